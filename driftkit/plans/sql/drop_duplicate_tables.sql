-- The dictionary without duplicate headers and without any row sharing a duplicate's table ID.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), losers AS (
  SELECT table_id FROM (
    SELECT table_id, row_number() OVER (
             PARTITION BY upper(rtrim(name)), upper(rtrim(sql_name)) ORDER BY rec_id) AS rn
    FROM d WHERE field_id = 0) WHERE rn > 1
)
SELECT * FROM d WHERE table_id NOT IN (SELECT table_id FROM losers)

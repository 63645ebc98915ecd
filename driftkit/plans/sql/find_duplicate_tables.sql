-- Duplicate table headers: every header but the earliest record per (name, sql_name) key pair.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), h AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY upper(rtrim(name)), upper(rtrim(sql_name)) ORDER BY rec_id) AS BIGINT) AS rn
  FROM d WHERE field_id = 0
)
SELECT rec_id, table_id, field_id, array_idx, name, sql_name, rn FROM h WHERE rn > 1

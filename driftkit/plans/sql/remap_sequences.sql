-- Sequences re-keyed with the smallest model table ID per mismatched table ID, found after step 1.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), losers AS (
  SELECT table_id FROM (
    SELECT table_id, row_number() OVER (
             PARTITION BY upper(rtrim(name)), upper(rtrim(sql_name)) ORDER BY rec_id) AS rn
    FROM d WHERE field_id = 0) WHERE rn > 1
), d1 AS (
  SELECT * FROM d WHERE table_id NOT IN (SELECT table_id FROM losers)
), t AS (
  SELECT * FROM model_element m
  WHERE element_type = 44
    AND EXISTS (SELECT 1 FROM model_element_data md WHERE md.element_handle = m.element_handle)
), m AS (
  SELECT h.table_id AS old_id, min(t.model_id) AS new_id
  FROM d1 h JOIN t ON upper(rtrim(h.name)) = upper(rtrim(t.name))
  WHERE h.field_id = 0 AND h.array_idx = 0 AND h.table_id <> t.model_id
  GROUP BY h.table_id
)
SELECT coalesce(m.new_id, s.tab_id) AS tab_id, s.next_val
FROM system_sequences s LEFT JOIN m ON s.tab_id = m.old_id

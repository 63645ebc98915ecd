-- Header/model-table pairs with equal name keys and different table IDs; model tables need a data row.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), t AS (
  SELECT * FROM model_element m
  WHERE element_type = 44
    AND EXISTS (SELECT 1 FROM model_element_data md WHERE md.element_handle = m.element_handle)
)
SELECT h.rec_id, t.name, h.sql_name, h.table_id AS old_id, t.model_id AS new_id
FROM d h JOIN t ON upper(rtrim(h.name)) = upper(rtrim(t.name))
WHERE h.field_id = 0 AND h.array_idx = 0 AND h.table_id <> t.model_id

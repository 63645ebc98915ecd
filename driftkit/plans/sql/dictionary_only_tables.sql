-- Headers whose name key matches no model table, with the number of non-header rows of their table ID.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
)
SELECT h.rec_id, h.table_id, h.name,
       (SELECT count(*) FROM d f WHERE f.table_id = h.table_id AND f.field_id <> 0) AS n_fields
FROM d h
WHERE h.field_id = 0
  AND NOT EXISTS (SELECT 1 FROM model_element m
                  WHERE m.element_type = 44 AND upper(rtrim(m.name)) = upper(rtrim(h.name)))

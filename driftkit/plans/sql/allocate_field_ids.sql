-- Conflicts with new_id = (largest field_id of the whole dictionary) + 1 + rn.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), r AS (
  SELECT * FROM d WHERE field_id > 0 AND (array_idx = 1 OR array_idx IS NULL)
), c AS (
  SELECT p.name AS table_name, r.table_id, r.field_id, r.rec_id, r.name, f.name AS model_name
  FROM r JOIN model_element f
    ON f.element_type = 42 AND r.table_id = f.parent_id AND r.field_id = f.model_id
  LEFT JOIN model_element p ON p.element_handle = f.parent_handle
  WHERE upper(rtrim(r.name)) <> upper(rtrim(f.name))
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_id ORDER BY rec_id, model_name) AS BIGINT) AS rn
  FROM c
)
SELECT *, (SELECT max(field_id) FROM d) + 1 + rn AS new_id FROM ranked

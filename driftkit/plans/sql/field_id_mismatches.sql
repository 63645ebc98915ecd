-- Representative field rows paired with the model field of the same table and name key, IDs differing.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), r AS (
  SELECT * FROM d WHERE field_id > 0 AND (array_idx = 1 OR array_idx IS NULL)
), f AS (
  SELECT * FROM model_element WHERE element_type = 42
)
SELECT p.name AS table_name, r.table_id, r.rec_id, f.name, r.field_id AS old_id, f.model_id AS new_id
FROM r JOIN f ON r.table_id = f.parent_id AND upper(rtrim(r.name)) = upper(rtrim(f.name))
LEFT JOIN model_element p ON p.element_handle = f.parent_handle
WHERE r.field_id <> f.model_id

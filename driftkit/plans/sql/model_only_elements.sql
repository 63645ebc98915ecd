-- Model tables with no header of their name key, and fields of matched tables with no field row by name.
WITH hk AS (
  SELECT DISTINCT upper(rtrim(name)) AS k, table_id FROM sql_dictionary WHERE field_id = 0
), t AS (
  SELECT * FROM model_element WHERE element_type = 44
)
SELECT element_handle, element_type, name, model_id, name AS table_name FROM t
WHERE upper(rtrim(name)) NOT IN (SELECT k FROM hk)
UNION ALL
SELECT f.element_handle, f.element_type, f.name, f.model_id, t.name AS table_name
FROM model_element f JOIN t ON f.parent_handle = t.element_handle
WHERE f.element_type = 42
  AND EXISTS (SELECT 1 FROM hk WHERE hk.k = upper(rtrim(t.name)))
  AND NOT EXISTS (
    SELECT 1 FROM hk JOIN sql_dictionary d ON d.table_id = hk.table_id AND d.field_id <> 0
    WHERE hk.k = upper(rtrim(t.name)) AND upper(rtrim(d.name)) = upper(rtrim(f.name)))

-- Every row at a conflicting (table ID, field ID) moved to the smallest allocated ID of that position.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), r AS (
  SELECT * FROM d WHERE field_id > 0 AND (array_idx = 1 OR array_idx IS NULL)
), c AS (
  SELECT r.table_id, r.field_id, r.rec_id, f.name AS model_name
  FROM r JOIN model_element f
    ON f.element_type = 42 AND r.table_id = f.parent_id AND r.field_id = f.model_id
  WHERE upper(rtrim(r.name)) <> upper(rtrim(f.name))
), alloc AS (
  SELECT table_id, field_id,
         (SELECT max(field_id) FROM d) + 1
           + row_number() OVER (PARTITION BY table_id ORDER BY rec_id, model_name) AS new_id
  FROM c
), moves AS (
  SELECT table_id, field_id, min(new_id) AS new_id FROM alloc GROUP BY 1, 2
)
SELECT d.rec_id, d.table_id, coalesce(moves.new_id, d.field_id) AS field_id, d.array_idx, d.name, d.sql_name
FROM d LEFT JOIN moves ON d.table_id = moves.table_id AND d.field_id = moves.field_id

-- (table_id, field_id, array_idx) positions held by more than one distinct record.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
)
SELECT table_id, field_id, array_idx, count(DISTINCT rec_id) AS n_records,
       list_sort(list(DISTINCT name)) AS names
FROM d GROUP BY table_id, field_id, array_idx
HAVING count(DISTINCT rec_id) > 1

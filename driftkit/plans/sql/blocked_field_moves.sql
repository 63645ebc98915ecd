-- Movers of the field re-key whose target (table_id, field_id) a stationary row holds.
WITH d AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), r AS (
  SELECT * FROM d WHERE field_id > 0 AND (array_idx = 1 OR array_idx IS NULL)
), f AS (
  SELECT * FROM model_element WHERE element_type = 42
), tg AS (
  SELECT r.table_id, upper(rtrim(r.name)) AS k, min(f.model_id) AS tgt
  FROM r JOIN f ON r.table_id = f.parent_id AND upper(rtrim(r.name)) = upper(rtrim(f.name))
  WHERE r.field_id <> f.model_id
  GROUP BY 1, 2
), x AS (
  SELECT d.*, CASE WHEN d.field_id <> 0
                   THEN coalesce(tg.tgt, CASE WHEN d.field_id < 0 THEN -d.field_id END) END AS tgt
  FROM d LEFT JOIN tg ON d.table_id = tg.table_id AND upper(rtrim(d.name)) = tg.k
), st AS (
  SELECT * FROM x WHERE tgt IS NULL
), mv AS (
  SELECT * FROM x WHERE tgt IS NOT NULL
)
SELECT rec_id, table_id, field_id, array_idx, name, sql_name, tgt AS new_id FROM mv
WHERE EXISTS (SELECT 1 FROM st WHERE st.table_id = mv.table_id AND st.field_id = mv.tgt)

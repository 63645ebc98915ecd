-- Dry run of the repair: records of the distinct dictionary that it deletes or re-keys.
WITH d0 AS (
  SELECT DISTINCT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary
), losers AS (
  SELECT table_id FROM (
    SELECT table_id, row_number() OVER (
             PARTITION BY upper(rtrim(name)), upper(rtrim(sql_name)) ORDER BY rec_id) AS rn
    FROM d0 WHERE field_id = 0) WHERE rn > 1
), d1 AS (
  SELECT * FROM d0 WHERE table_id NOT IN (SELECT table_id FROM losers)
), t AS (
  SELECT * FROM model_element m
  WHERE element_type = 44
    AND EXISTS (SELECT 1 FROM model_element_data md WHERE md.element_handle = m.element_handle)
), tm AS (
  SELECT h.table_id AS old_id, min(t.model_id) AS new_id
  FROM d1 h JOIN t ON upper(rtrim(h.name)) = upper(rtrim(t.name))
  WHERE h.field_id = 0 AND h.array_idx = 0 AND h.table_id <> t.model_id
  GROUP BY h.table_id
), d2 AS (
  SELECT d1.rec_id, abs(coalesce(tm.new_id, d1.table_id)) AS table_id,
         d1.field_id, d1.array_idx, d1.name, d1.sql_name
  FROM d1 LEFT JOIN tm ON d1.table_id = tm.old_id
), f AS (
  SELECT * FROM model_element WHERE element_type = 42
), tg AS (
  SELECT r.table_id, upper(rtrim(r.name)) AS k, min(f.model_id) AS tgt
  FROM d2 r JOIN f ON r.table_id = f.parent_id AND upper(rtrim(r.name)) = upper(rtrim(f.name))
  WHERE r.field_id > 0 AND (r.array_idx = 1 OR r.array_idx IS NULL) AND r.field_id <> f.model_id
  GROUP BY 1, 2
), x AS (
  SELECT d2.*, CASE WHEN d2.field_id <> 0
                    THEN coalesce(tg.tgt, CASE WHEN d2.field_id < 0 THEN -d2.field_id END) END AS tgt
  FROM d2 LEFT JOIN tg ON d2.table_id = tg.table_id AND upper(rtrim(d2.name)) = tg.k
), st AS (
  SELECT * FROM x WHERE tgt IS NULL
), mv AS (
  SELECT * FROM x WHERE tgt IS NOT NULL
), d3 AS (
  SELECT rec_id, table_id, field_id, array_idx, name, sql_name FROM st
  UNION ALL
  SELECT rec_id, table_id, tgt AS field_id, array_idx, name, sql_name FROM mv
  WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.table_id = mv.table_id AND st.field_id = mv.tgt)
), c AS (
  SELECT r.table_id, r.field_id, r.rec_id, f.name AS model_name
  FROM d3 r JOIN f ON r.table_id = f.parent_id AND r.field_id = f.model_id
  WHERE r.field_id > 0 AND (r.array_idx = 1 OR r.array_idx IS NULL)
    AND upper(rtrim(r.name)) <> upper(rtrim(f.name))
), alloc AS (
  SELECT table_id, field_id,
         (SELECT max(field_id) FROM d3) + 1
           + row_number() OVER (PARTITION BY table_id ORDER BY rec_id, model_name) AS new_id
  FROM c
), moves AS (
  SELECT table_id, field_id, min(new_id) AS new_id FROM alloc GROUP BY 1, 2
), d4 AS (
  SELECT d3.rec_id, d3.table_id, coalesce(moves.new_id, d3.field_id) AS field_id,
         d3.array_idx, d3.name, d3.sql_name
  FROM d3 LEFT JOIN moves ON d3.table_id = moves.table_id AND d3.field_id = moves.field_id
)
SELECT d0.rec_id, CASE WHEN d4.rec_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       d0.table_id AS old_table_id, d4.table_id AS new_table_id,
       d0.field_id AS old_field_id, d4.field_id AS new_field_id
FROM d0 LEFT JOIN d4 ON d0.rec_id = d4.rec_id
WHERE d4.rec_id IS NULL OR d4.table_id IS DISTINCT FROM d0.table_id
   OR d4.field_id IS DISTINCT FROM d0.field_id

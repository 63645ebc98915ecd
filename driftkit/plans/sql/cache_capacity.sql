-- Every catalog table with budget, records that fit (truncated) and whether its count fits.
WITH r AS (
  SELECT CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
              THEN coalesce(TRY_CAST(trim(value) AS BIGINT), 0) ELSE 0 END AS v
  FROM global_config WHERE server_id = '' AND upper(rtrim(name)) = 'ENTIRETABLECACHELIMIT'
), b AS (
  SELECT CAST(CASE WHEN coalesce(min(v), 0) = 0 THEN 96 ELSE min(v) END AS BIGINT) AS budget_kb FROM r
), budget AS (
  SELECT budget_kb, budget_kb * 1024 AS budget_bytes FROM b
), capacity AS (
  SELECT c.table_name, c.table_type, c.table_group, c.cache_level, c.record_size, c.record_count,
         budget.budget_kb,
         CASE WHEN c.record_size <> 0 THEN budget.budget_bytes // c.record_size END AS max_records,
         c.record_count <= CASE WHEN c.record_size <> 0 THEN budget.budget_bytes // c.record_size END AS fits
  FROM table_catalog c CROSS JOIN budget
)
SELECT * FROM capacity

-- The audit: oversized whole-cached tables as warnings, small uncached Group/Parameter tables as info.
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
, audit AS (
  SELECT *,
         cache_level = 'EntireTable' AND record_count > max_records AS is_warning
  FROM capacity
  WHERE table_type = 'Regular'
    AND upper(table_name) NOT IN ('AIFSQLCDCENABLEDTABLES', 'AIFSQLCTTRIGGERS', 'AIFSQLCTVERSION')
    AND ((cache_level = 'EntireTable' AND record_count > max_records)
         OR (table_group IN ('Group', 'Parameter') AND cache_level <> 'EntireTable' AND record_count > 0))
)
SELECT table_name, table_type, table_group, cache_level, record_size, record_count, budget_kb,
       max_records, fits,
       CASE WHEN is_warning THEN 'warning' ELSE 'info' END AS severity,
       table_name || CASE WHEN is_warning THEN ': over budget (' ELSE ': caching candidate (' END
         || CAST(budget_kb AS VARCHAR) || ' KB)' AS message
FROM audit

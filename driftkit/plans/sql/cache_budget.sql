-- Whole-table cache budget from the all-servers setting; 0, missing or unreadable gives 96 KB.
WITH r AS (
  SELECT CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$')
              THEN coalesce(TRY_CAST(trim(value) AS BIGINT), 0) ELSE 0 END AS v
  FROM global_config WHERE server_id = '' AND upper(rtrim(name)) = 'ENTIRETABLECACHELIMIT'
), b AS (
  SELECT CAST(CASE WHEN coalesce(min(v), 0) = 0 THEN 96 ELSE min(v) END AS BIGINT) AS budget_kb FROM r
), budget AS (
  SELECT budget_kb, budget_kb * 1024 AS budget_bytes FROM b
)
SELECT budget_kb, budget_bytes FROM budget

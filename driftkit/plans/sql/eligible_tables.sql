-- Regular catalog tables outside the three that cannot be counted.
SELECT * FROM table_catalog
WHERE table_type = 'Regular'
  AND upper(table_name) NOT IN ('AIFSQLCDCENABLEDTABLES', 'AIFSQLCTTRIGGERS', 'AIFSQLCTVERSION')

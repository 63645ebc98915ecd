-- Sequence rows whose tab_id is the table_id of no table header.
SELECT s.tab_id, s.next_val FROM system_sequences s
WHERE NOT EXISTS (SELECT 1 FROM sql_dictionary d WHERE d.field_id = 0 AND d.table_id = s.tab_id)

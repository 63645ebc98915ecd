-- The dictionary backup holds every row of the dictionary, repeats included.
SELECT rec_id, table_id, field_id, array_idx, name, sql_name FROM sql_dictionary

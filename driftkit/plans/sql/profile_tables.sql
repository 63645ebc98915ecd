-- Row count and widest row in bytes (8 long/timestamp, 4 int, 1 boolean, UTF-8 bytes of text, 0 NULL) per table.
SELECT 'sql_dictionary' AS table_name, count(*) AS record_count,
       max(CASE WHEN rec_id IS NULL THEN 0 ELSE 8 END
           + CASE WHEN table_id IS NULL THEN 0 ELSE 8 END
           + CASE WHEN field_id IS NULL THEN 0 ELSE 8 END
           + CASE WHEN array_idx IS NULL THEN 0 ELSE 4 END
           + CASE WHEN name IS NULL THEN 0 ELSE strlen(name) END
           + CASE WHEN sql_name IS NULL THEN 0 ELSE strlen(sql_name) END) AS record_size
FROM sql_dictionary
UNION ALL
SELECT 'model_element' AS table_name, count(*) AS record_count,
       max(CASE WHEN element_handle IS NULL THEN 0 ELSE 8 END
           + CASE WHEN element_type IS NULL THEN 0 ELSE 4 END
           + CASE WHEN name IS NULL THEN 0 ELSE strlen(name) END
           + CASE WHEN model_id IS NULL THEN 0 ELSE 8 END
           + CASE WHEN parent_handle IS NULL THEN 0 ELSE 8 END
           + CASE WHEN parent_id IS NULL THEN 0 ELSE 8 END) AS record_size
FROM model_element
UNION ALL
SELECT 'model_element_data' AS table_name, count(*) AS record_count,
       max(CASE WHEN element_handle IS NULL THEN 0 ELSE 8 END
           + CASE WHEN legacy_id IS NULL THEN 0 ELSE 8 END) AS record_size
FROM model_element_data
UNION ALL
SELECT 'system_sequences' AS table_name, count(*) AS record_count,
       max(CASE WHEN tab_id IS NULL THEN 0 ELSE 8 END
           + CASE WHEN next_val IS NULL THEN 0 ELSE 8 END) AS record_size
FROM system_sequences
UNION ALL
SELECT 'table_catalog' AS table_name, count(*) AS record_count,
       max(CASE WHEN table_name IS NULL THEN 0 ELSE strlen(table_name) END
           + CASE WHEN table_type IS NULL THEN 0 ELSE strlen(table_type) END
           + CASE WHEN table_group IS NULL THEN 0 ELSE strlen(table_group) END
           + CASE WHEN cache_level IS NULL THEN 0 ELSE strlen(cache_level) END
           + CASE WHEN record_size IS NULL THEN 0 ELSE 8 END
           + CASE WHEN record_count IS NULL THEN 0 ELSE 8 END) AS record_size
FROM table_catalog
UNION ALL
SELECT 'global_config' AS table_name, count(*) AS record_count,
       max(CASE WHEN server_id IS NULL THEN 0 ELSE strlen(server_id) END
           + CASE WHEN name IS NULL THEN 0 ELSE strlen(name) END
           + CASE WHEN value IS NULL THEN 0 ELSE strlen(value) END) AS record_size
FROM global_config
UNION ALL
SELECT 'label_lines' AS table_name, count(*) AS record_count,
       max(CASE WHEN path IS NULL THEN 0 ELSE strlen(path) END
           + CASE WHEN line_no IS NULL THEN 0 ELSE 8 END
           + CASE WHEN line IS NULL THEN 0 ELSE strlen(line) END) AS record_size
FROM label_lines
UNION ALL
SELECT 'hosts' AS table_name, count(*) AS record_count,
       max(CASE WHEN host IS NULL THEN 0 ELSE strlen(host) END
           + CASE WHEN reachable IS NULL THEN 0 ELSE 1 END) AS record_size
FROM hosts
UNION ALL
SELECT 'server_instances' AS table_name, count(*) AS record_count,
       max(CASE WHEN host IS NULL THEN 0 ELSE strlen(host) END
           + CASE WHEN drive IS NULL THEN 0 ELSE strlen(drive) END
           + CASE WHEN instance IS NULL THEN 0 ELSE strlen(instance) END) AS record_size
FROM server_instances
UNION ALL
SELECT 'file_listing' AS table_name, count(*) AS record_count,
       max(CASE WHEN host IS NULL THEN 0 ELSE strlen(host) END
           + CASE WHEN directory IS NULL THEN 0 ELSE strlen(directory) END
           + CASE WHEN file_name IS NULL THEN 0 ELSE strlen(file_name) END
           + CASE WHEN size_bytes IS NULL THEN 0 ELSE 8 END
           + CASE WHEN modified_at IS NULL THEN 0 ELSE 8 END) AS record_size
FROM file_listing
UNION ALL
SELECT 'version_reports' AS table_name, count(*) AS record_count,
       max(CASE WHEN host IS NULL THEN 0 ELSE strlen(host) END
           + CASE WHEN directory IS NULL THEN 0 ELSE strlen(directory) END
           + CASE WHEN file_name IS NULL THEN 0 ELSE strlen(file_name) END
           + CASE WHEN file_version IS NULL THEN 0 ELSE strlen(file_version) END
           + CASE WHEN product_version IS NULL THEN 0 ELSE strlen(product_version) END
           + CASE WHEN file_description IS NULL THEN 0 ELSE strlen(file_description) END
           + CASE WHEN product_name IS NULL THEN 0 ELSE strlen(product_name) END
           + CASE WHEN failed IS NULL THEN 0 ELSE 1 END
           + CASE WHEN reported_at IS NULL THEN 0 ELSE 8 END) AS record_size
FROM version_reports

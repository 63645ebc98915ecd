-- Per lower-cased library name: hosts and distinct versions ('' for NULL) of successful reads.
WITH reach AS (
  SELECT upper(host) AS host FROM hosts GROUP BY upper(host) HAVING bool_or(reachable)
), loc AS (
  SELECT DISTINCT * FROM (
    SELECT reach.host, 'c/Program Files (x86)/Erp/60/Client/' || f AS directory
    FROM reach CROSS JOIN (VALUES ('Bin'), ('Bin/Connectors'), ('Share/Include')) AS t(f)
    UNION ALL
    SELECT reach.host, lower(i.drive) || '/Program Files/Erp/60/Server/' || i.instance || '/' || f
    FROM server_instances i JOIN reach ON upper(i.host) = reach.host
    CROSS JOIN (VALUES ('bin'), ('bin/Connectors'), ('bin/Application/Share/Include')) AS t(f)
    WHERE lower(i.drive) IN ('c', 'd') AND lower(i.instance) <> 'common'
  )
), sel AS (
  SELECT l.host, l.directory, l.file_name FROM file_listing l
  WHERE ends_with(lower(l.file_name), '.dll')
    AND EXISTS (SELECT 1 FROM loc WHERE loc.host = upper(l.host) AND lower(loc.directory) = lower(l.directory))
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY host, directory, file_name
           ORDER BY reported_at DESC, file_version DESC NULLS LAST, product_version DESC NULLS LAST,
                    file_description DESC NULLS LAST, product_name DESC NULLS LAST, failed DESC) AS rn
  FROM version_reports
), latest AS (
  SELECT * FROM ranked WHERE rn = 1
), inventory AS (
  SELECT upper(s.host) AS computer_name,
         CASE WHEN NOT r.failed THEN r.file_version END AS file_version,
         CASE WHEN NOT r.failed THEN r.product_version END AS product_version,
         s.file_name AS original_name, s.directory AS file_path,
         CASE WHEN NOT r.failed THEN r.file_description END AS file_description,
         CASE WHEN NOT r.failed THEN r.product_name END AS product_name,
         CASE WHEN r.host IS NULL THEN 'Path Not Accessible' WHEN r.failed THEN 'Failed To Query'
              ELSE 'Success' END AS status
  FROM sel s LEFT JOIN latest r
    ON r.host = s.host AND r.directory = s.directory AND r.file_name = s.file_name
)
SELECT lower(original_name) AS file_name, count(DISTINCT computer_name) AS n_hosts,
       count(DISTINCT coalesce(file_version, '')) AS n_versions,
       list_sort(list(DISTINCT coalesce(file_version, ''))) AS versions,
       count(DISTINCT coalesce(file_version, '')) > 1 AS is_drift
FROM inventory WHERE status = 'Success' GROUP BY lower(original_name)

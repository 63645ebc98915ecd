-- Newest report per file (ties resolved to the greatest values); exact repeats count once.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY host, directory, file_name
           ORDER BY reported_at DESC, file_version DESC NULLS LAST, product_version DESC NULLS LAST,
                    file_description DESC NULLS LAST, product_name DESC NULLS LAST, failed DESC) AS rn
  FROM version_reports
)
SELECT host, directory, file_name, file_version, product_version, file_description, product_name,
       failed, reported_at
FROM ranked WHERE rn = 1

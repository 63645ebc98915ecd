-- Successful distinct reports whose file version differs from the previous report of the same file.
WITH ok AS (
  SELECT DISTINCT host, directory, file_name, file_version, product_version, file_description,
         product_name, reported_at
  FROM version_reports WHERE NOT failed
), w AS (
  SELECT *,
         lag(file_version) OVER o AS previous_version,
         row_number() OVER o AS rn
  FROM ok
  WINDOW o AS (PARTITION BY host, directory, file_name
               ORDER BY reported_at, file_version NULLS FIRST, product_version NULLS FIRST,
                        file_description NULLS FIRST, product_name NULLS FIRST)
)
SELECT host, directory, file_name, reported_at, previous_version, file_version
FROM w WHERE rn > 1 AND previous_version IS DISTINCT FROM file_version

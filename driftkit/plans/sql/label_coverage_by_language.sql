-- Per branch and language with a label file: distinct labels, and English labels the language lacks.
WITH f AS (
  SELECT path, line, split_part(substr(path, 5), '/', 1) AS branch,
         CASE regexp_extract(path, '[^/]*$')
           WHEN 'axABCen-us.ald' THEN 'en-us' WHEN 'axABCes-mx.ald' THEN 'es-mx'
           WHEN 'axABCde-de.ald' THEN 'de-de' END AS language
  FROM label_lines
  WHERE starts_with(path, '/vc/') AND strpos(substr(path, 5), '/') > 0
), g AS (
  SELECT *, regexp_extract(line, '^@ABC[0-9]+') AS label FROM f WHERE branch <> '' AND language IS NOT NULL
), files AS (
  SELECT DISTINCT branch, language FROM g
), present AS (
  SELECT DISTINCT branch, language, label FROM g WHERE label <> '' AND length(line) > length(label)
)
SELECT files.branch, files.language,
       (SELECT count(*) FROM present p WHERE p.branch = files.branch AND p.language = files.language) AS n_labels,
       CASE WHEN files.language = 'en-us' THEN CAST(0 AS BIGINT)
            ELSE (SELECT count(*) FROM present e
                  WHERE e.branch = files.branch AND e.language = 'en-us'
                    AND NOT EXISTS (SELECT 1 FROM present o WHERE o.branch = e.branch
                                    AND o.language = files.language AND o.label = e.label)) END AS n_missing
FROM files

-- English labels that branch dev adds, removes or changes relative to branch main.
WITH f AS (
  SELECT path, line_no, line, split_part(substr(path, 5), '/', 1) AS branch
  FROM label_lines
  WHERE starts_with(path, '/vc/') AND strpos(substr(path, 5), '/') > 0
    AND regexp_extract(path, '[^/]*$') = 'axABCen-us.ald'
), tagged AS (
  SELECT * FROM f WHERE branch <> ''
), ids AS (
  SELECT *, regexp_extract(line, '^@ABC[0-9]+') AS label FROM tagged
), labels AS (
  SELECT branch, path, line_no, label, substr(line, length(label) + 1) AS contents
  FROM ids WHERE label <> '' AND length(line) > length(label)
)
, sides AS (
  SELECT label,
         coalesce(list_sort(list(DISTINCT contents) FILTER (WHERE branch = 'main')), []) AS base_contents,
         coalesce(list_sort(list(DISTINCT contents) FILTER (WHERE branch = 'dev')), []) AS target_contents
  FROM labels WHERE branch IN ('main', 'dev') GROUP BY label
)
SELECT label,
       CASE WHEN len(base_contents) = 0 THEN 'added'
            WHEN len(target_contents) = 0 THEN 'removed' ELSE 'changed' END AS change,
       base_contents, target_contents
FROM sides WHERE base_contents <> target_contents

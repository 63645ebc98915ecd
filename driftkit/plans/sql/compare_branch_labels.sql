-- Per English label: branches holding it, distinct texts, branches lacking it, and a status.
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
, allb AS (
  SELECT list_sort(list(DISTINCT branch)) AS all_b FROM labels
), per AS (
  SELECT label, count(DISTINCT branch) AS n_branches, count(DISTINCT contents) AS n_variants,
         list(DISTINCT branch) AS held
  FROM labels GROUP BY label
), out AS (
  SELECT label, n_branches, n_variants,
         list_sort(list_filter(all_b, lambda x: NOT list_contains(held, x))) AS missing_branches
  FROM per CROSS JOIN allb
)
SELECT label, n_branches, n_variants, missing_branches,
       CASE WHEN n_variants > 1 THEN 'different'
            WHEN len(missing_branches) > 0 THEN 'missing' ELSE 'same' END AS status
FROM out

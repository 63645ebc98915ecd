-- Each text of every English label with more than one, and the branches holding that text.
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
, v AS (
  SELECT label, contents, list_sort(list(DISTINCT branch)) AS branches FROM labels GROUP BY label, contents
), s AS (
  SELECT label, count(*) AS n_variants FROM v GROUP BY label HAVING count(*) > 1
)
SELECT v.label, s.n_variants, v.contents, len(v.branches) AS n_branches, v.branches
FROM v JOIN s ON v.label = s.label

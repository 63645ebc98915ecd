-- Labels defined two or more times in one file, with their number of distinct texts.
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
SELECT branch, path, label, count(*) AS n_definitions, count(DISTINCT contents) AS n_variants
FROM labels GROUP BY branch, path, label HAVING count(*) > 1

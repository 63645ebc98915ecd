-- English label file lines that are neither label lines, blank, nor comments, with a reason.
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
SELECT path, line_no, line, branch,
       CASE WHEN regexp_matches(line, '^@ABC[0-9]+$') THEN 'bare_id'
            WHEN regexp_matches(line, '^[ \t\n\v\f\r]') THEN 'indented' ELSE 'other' END AS reason
FROM ids
WHERE NOT (label <> '' AND length(line) > length(label))
  AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*$')
  AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*;')

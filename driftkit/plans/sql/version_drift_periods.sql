-- Periods in which the files of one name had several versions, from what each file held at every moment.
WITH r AS (
  SELECT lower(host) AS host, lower(directory) AS directory, lower(file_name) AS file_name, reported_at,
         max(coalesce(file_version, '')) AS version
  FROM version_reports WHERE NOT failed AND lower(file_name) LIKE '%.dll'
  GROUP BY ALL
), held AS (
  SELECT file_name, version, reported_at AS since,
         lead(reported_at) OVER (PARTITION BY host, directory, file_name ORDER BY reported_at) AS until
  FROM r
), moments AS (
  SELECT m.file_name, m.since AS moment, count(DISTINCT h.version) > 1 AS drifts
  FROM (SELECT DISTINCT file_name, since FROM held) m
  JOIN held h ON h.file_name = m.file_name AND h.since <= m.since AND (h.until IS NULL OR h.until > m.since)
  GROUP BY ALL
), turns AS (
  SELECT *, lag(drifts, 1, false) OVER (PARTITION BY file_name ORDER BY moment) AS drifted FROM moments
), periods AS (
  SELECT file_name, drifts, moment AS started_at, lead(moment) OVER (PARTITION BY file_name ORDER BY moment) AS ended_at
  FROM turns WHERE drifts <> drifted
)
SELECT p.file_name, p.started_at, p.ended_at, list_sort(list(DISTINCT h.version)) AS versions
FROM periods p
JOIN held h ON h.file_name = p.file_name AND (p.ended_at IS NULL OR h.since < p.ended_at)
           AND (h.until IS NULL OR h.until > p.started_at)
WHERE p.drifts
GROUP BY ALL

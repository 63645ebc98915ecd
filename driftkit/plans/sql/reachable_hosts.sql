-- Upper-cased hosts with at least one reachable record.
WITH reach AS (
  SELECT upper(host) AS host FROM hosts GROUP BY upper(host) HAVING bool_or(reachable)
)
SELECT host FROM reach

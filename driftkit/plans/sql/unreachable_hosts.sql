-- Upper-cased hosts never recorded as reachable.
SELECT upper(host) AS host FROM hosts GROUP BY upper(host) HAVING NOT bool_or(reachable)

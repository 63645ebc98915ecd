-- Three client folders per reachable host plus three per server instance on drive c or d.
WITH reach AS (
  SELECT upper(host) AS host FROM hosts GROUP BY upper(host) HAVING bool_or(reachable)
), loc AS (
  SELECT DISTINCT * FROM (
    SELECT reach.host, 'c/Program Files (x86)/Erp/60/Client/' || f AS directory
    FROM reach CROSS JOIN (VALUES ('Bin'), ('Bin/Connectors'), ('Share/Include')) AS t(f)
    UNION ALL
    SELECT reach.host, lower(i.drive) || '/Program Files/Erp/60/Server/' || i.instance || '/' || f
    FROM server_instances i JOIN reach ON upper(i.host) = reach.host
    CROSS JOIN (VALUES ('bin'), ('bin/Connectors'), ('bin/Application/Share/Include')) AS t(f)
    WHERE lower(i.drive) IN ('c', 'd') AND lower(i.instance) <> 'common'
  )
)
SELECT host, directory FROM loc

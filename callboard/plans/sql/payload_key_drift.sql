SELECT endpoint, e.key AS key_name,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'json_null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       count(*) AS payloads, count(*) / max(total) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS total
    FROM responses WHERE payload IS NOT NULL
) p, json_each(p.payload) e
GROUP BY 1, 2, 3

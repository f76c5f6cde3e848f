SELECT event_id, min(record_id) AS since_record_id, count(*) AS sightings,
       last(is_in_theater ORDER BY record_id) AS last_flag, last(title ORDER BY record_id) AS title
FROM (
    SELECT *, max(record_id) FILTER (is_in_theater) OVER (PARTITION BY event_id) AS last_in_scope
    FROM judged_records WHERE schedule_type = 'EVENT'
)
WHERE (last_in_scope IS NULL OR record_id > last_in_scope)
  AND event_id IN (SELECT schedule_id FROM shows WHERE event_type = 'EVENT'
                   UNION SELECT schedule_id FROM accepted WHERE schedule_type = 'EVENT')
GROUP BY event_id

SELECT s.* EXCLUDE (roster), array_to_string(roster, ',') AS member_ids, last_run_id,
       coalesce(items, 0) AS applied_items
FROM synced_shows s
LEFT JOIN (
    SELECT schedule_id, max(run_id) AS last_run_id, count(*) AS items
    FROM classified_items GROUP BY schedule_id
) USING (schedule_id)

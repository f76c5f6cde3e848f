SELECT schedule_id, min(schedule_id) OVER w AS group_id, count(*) OVER w AS group_size,
       coalesce(len(roster), 0)::INT AS roster_size
FROM shows LEFT JOIN stored_rosters USING (schedule_id)
WHERE title IS NOT NULL AND show_date IS NOT NULL
WINDOW w AS (PARTITION BY title, show_date, roster)
QUALIFY group_size > 1

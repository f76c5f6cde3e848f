-- What the stored tables publish.
SELECT schedule_id, strftime(show_date, '%Y-%m') AS month_key, reference_code, title,
       epoch_us(show_date) // 1000000 AS epoch_seconds,
       if(event_type = 'EVENT', 'E', 'S') AS type_flag, coalesce(ids, []) AS ids, show_date
FROM stored_shows
LEFT JOIN (
    SELECT schedule_id, list_sort(list(member_id)) AS ids
    FROM show_members JOIN members USING (member_id) GROUP BY schedule_id
) USING (schedule_id)
WHERE show_date >= '2024-01-01'

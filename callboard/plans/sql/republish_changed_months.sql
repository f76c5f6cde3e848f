WITH republished AS (
    SELECT schedule_id, strftime(show_date, '%Y-%m') AS month_key, title,
           epoch_us(show_date) // 1000000 AS epoch_seconds,
           if(event_type = 'EVENT', 'E', 'S') AS type_flag, coalesce(ids, []) AS ids
    FROM merged_shows
    LEFT JOIN (
        SELECT schedule_id, list_sort(list(member_id)) AS ids
        FROM merged_links JOIN merged_members USING (member_id) GROUP BY schedule_id
    ) USING (schedule_id)
    WHERE show_date >= '2024-01-01'
)
SELECT month_key, count(*) FILTER (b.ids IS NULL) AS added,
       count(*) FILTER (a.ids IS NULL) AS removed,
       count(*) FILTER (
           a.ids IS NOT NULL AND b.ids IS NOT NULL
           AND (a.title, a.epoch_seconds, a.type_flag, a.ids)
               IS DISTINCT FROM (b.title, b.epoch_seconds, b.type_flag, b.ids)) AS altered,
       count(a.ids) AS tuples_after
FROM exported_tuples b FULL JOIN republished a USING (month_key, schedule_id)
GROUP BY month_key HAVING added + removed + altered > 0

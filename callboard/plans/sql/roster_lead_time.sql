WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY fetched_at, record_id) AS place
    FROM accepted
), announcements AS (
    SELECT strftime(show_date, '%Y-%m') AS month_key, schedule_type,
           (epoch_us(show_date) - epoch_us(fetched_at)) // 60000000 AS lead_minutes
    FROM placed WHERE len(roster) > 0
    QUALIFY place > 1 AND place = min(place) OVER (PARTITION BY schedule_id)
)
SELECT month_key, schedule_type, count(*) AS schedules,
       count(*) FILTER (lead_minutes < 0) AS late_schedules, min(lead_minutes) AS min_minutes,
       list_sort(list(lead_minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(lead_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
       max(lead_minutes) AS max_minutes
FROM announcements GROUP BY month_key, schedule_type

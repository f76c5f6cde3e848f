SELECT schedule_id, strftime(show_date, '%Y-%m') AS utc_month,
       strftime(local_time, '%Y-%m') AS local_month, local_time::DATE AS local_day,
       show_date >= '2024-01-01' AS in_utc_export, local_time >= '2024-01-01' AS in_local_export
FROM (SELECT *, show_date + INTERVAL 7 HOUR AS local_time FROM stored_shows)
WHERE utc_month <> local_month

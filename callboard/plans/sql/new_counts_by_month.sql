SELECT date_text[:7] AS month_key, count(*) AS new_schedules,
       count(*) FILTER (schedule_type = 'EVENT') AS new_events, count(DISTINCT run_id) AS runs,
       (row_number() OVER (ORDER BY min(record_id)))::INT AS line_no
FROM compared_records WHERE is_new GROUP BY month_key

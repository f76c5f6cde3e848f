SELECT schedule_id, record_id, run_id, code AS reference_code, title, show_date,
       schedule_type AS event_type, len(roster)::INT AS roster_size,
       count(*) OVER (PARTITION BY schedule_id) AS sightings
FROM compared_records QUALIFY is_new

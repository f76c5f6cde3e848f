-- The shows after the accepted records.
SELECT *, NULL::BIGINT AS last_record_id FROM stored_shows ANTI JOIN accepted USING (schedule_id)
UNION ALL
SELECT a.schedule_id,
       if(s.schedule_id IS NULL, arg_min(code, record_id) OVER w, s.reference_code),
       a.title, a.show_date, schedule_type, record_id
FROM accepted a LEFT JOIN stored_shows s ON s.schedule_id = a.schedule_id
WINDOW w AS (PARTITION BY a.schedule_id)
QUALIFY record_id = max(record_id) OVER w

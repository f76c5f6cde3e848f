-- The accepted records, each with its schedule's previous record or else its stored state.
SELECT a.*, lag(record_id) OVER w IS NULL AS is_first,
       is_first AND s.schedule_id IS NULL AS is_new,
       if(is_first, s.title, lag(a.title) OVER w) AS old_title,
       if(is_first, s.show_date, lag(a.show_date) OVER w) AS old_date,
       if(is_first, coalesce(s.event_type, 'SHOW'), lag(schedule_type) OVER w) AS old_type,
       if(is_first, s.reference_code, lag(code) OVER w) AS old_code,
       coalesce(lag(a.roster) OVER w, r.roster, []) AS old_roster
FROM accepted a
LEFT JOIN stored_shows s ON s.schedule_id = a.schedule_id
LEFT JOIN stored_rosters r ON r.schedule_id = a.schedule_id
WINDOW w AS (PARTITION BY a.schedule_id ORDER BY record_id)

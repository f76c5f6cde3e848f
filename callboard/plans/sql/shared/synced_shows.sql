-- The shows after every accepted item has been applied, with their rosters.
SELECT schedule_id, if(s.schedule_id IS NULL, i.code, s.reference_code) AS reference_code,
       unnest(coalesce(i.latest, {
           'title': s.title, 'show_date': s.show_date, 'event_type': s.event_type,
           'roster': coalesce(r.roster, [])}))
FROM stored_shows s
FULL JOIN (
    SELECT schedule_id, arg_min(code, seq) AS code,
           arg_max({'title': title, 'show_date': show_date, 'event_type': schedule_type,
                    'roster': roster}, seq) AS latest
    FROM classified_items GROUP BY schedule_id
) i USING (schedule_id)
LEFT JOIN stored_rosters r USING (schedule_id)

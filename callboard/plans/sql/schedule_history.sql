SELECT schedule_id, (row_number() OVER w)::INT AS version_no, title, show_date,
       schedule_type AS event_type, array_to_string(roster, ',') AS member_ids,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER w AS valid_to,
       count(*) AS sightings
FROM (
    SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY fetched_at, record_id) AS place,
           row_number() OVER (PARTITION BY schedule_id, title, show_date, schedule_type, roster
                              ORDER BY fetched_at, record_id) AS place_among_equals
    FROM accepted
)
GROUP BY schedule_id, title, show_date, schedule_type, roster, place - place_among_equals
WINDOW w AS (PARTITION BY schedule_id ORDER BY min(place))

SELECT member_id, (row_number() OVER w)::INT AS version_no, name, member_type,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER w AS valid_to,
       count(*) AS sightings
FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY fetched_at, record_id) AS place,
           row_number() OVER (PARTITION BY member_id, name, member_type
                              ORDER BY fetched_at, record_id) AS place_among_equals
    FROM cast_entries WHERE is_last
)
GROUP BY member_id, name, member_type, place - place_among_equals
WINDOW w AS (PARTITION BY member_id ORDER BY min(place))

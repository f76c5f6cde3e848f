WITH fields AS (
    SELECT schedule_id, record_id, unnest(['title', 'date', 'roster']) AS field_name,
           unnest([title, show_date::VARCHAR, roster::VARCHAR]) AS value
    FROM accepted
), stretches AS (
    SELECT schedule_id, field_name, value, min(record_id) AS record_id, count(*) AS sightings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY schedule_id, field_name ORDER BY record_id)
                  - row_number() OVER (
                      PARTITION BY schedule_id, field_name, value ORDER BY record_id) AS stretch
        FROM fields
    )
    GROUP BY schedule_id, field_name, value, stretch
)
SELECT record_id AS changed_record_id, field_name, schedule_id,
       lead(record_id) OVER w AS reverted_record_id, sightings
FROM stretches
WINDOW w AS (PARTITION BY schedule_id, field_name ORDER BY record_id)
QUALIFY lag(record_id) OVER w IS NOT NULL AND reverted_record_id IS NOT NULL
    AND lag(value) OVER w IS NOT DISTINCT FROM lead(value) OVER w

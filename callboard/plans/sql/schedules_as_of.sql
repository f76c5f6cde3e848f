WITH versions AS (
    SELECT schedule_id, record_id, fetched_at, title, show_date, roster FROM accepted
    UNION ALL
    SELECT schedule_id, NULL, '-infinity'::TIMESTAMP, title, show_date, coalesce(roster, [])
    FROM stored_shows LEFT JOIN stored_rosters USING (schedule_id)
)
SELECT as_of, schedule_id, record_id, title, show_date, array_to_string(roster, ',') AS member_ids
FROM (SELECT unnest(['2025-03-01', '2025-04-01', '2025-05-01']::TIMESTAMP[]) AS as_of)
JOIN versions ON fetched_at <= as_of
QUALIFY show_date >= as_of AND row_number() OVER (
    PARTITION BY as_of, schedule_id ORDER BY fetched_at DESC, record_id DESC) = 1

SELECT member_id, month_key, count(*) AS bookings,
       count(*) FILTER (schedule_type = 'EVENT') AS event_bookings
FROM (
    SELECT unnest(roster) AS member_id, strftime(show_date, '%Y-%m') AS month_key, schedule_type
    FROM accepted WHERE record_id IN (SELECT max(record_id) FROM accepted GROUP BY schedule_id)
)
GROUP BY ALL

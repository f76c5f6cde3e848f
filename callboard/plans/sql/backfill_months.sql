SELECT schedule_id, first(code) OVER w AS reference_code, title, show_date,
       schedule_type AS event_type, array_to_string(roster, ',') AS member_ids,
       first(printf('%04d-%02d', listing_year, listing_month)) OVER w AS first_month,
       printf('%04d-%02d', listing_year, listing_month) AS last_month
FROM judged_items
WHERE outcome = 'accepted'
WINDOW w AS (PARTITION BY schedule_id ORDER BY listing_year, listing_month, seq)
QUALIFY lead(seq) OVER w IS NULL

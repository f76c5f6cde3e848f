SELECT c.site_id, c.listing_year, c.listing_month, c.schedule_type, reference_code, last_run_id,
       min(l.run_id) AS missing_run_id, times_listed,
       EXISTS (
           SELECT 1 FROM listed_items o
           WHERE o.site_id = c.site_id AND o.reference_code = c.reference_code
             AND o.run_id > c.last_run_id) AS moved
FROM (
    SELECT site_id, listing_year, listing_month, schedule_type, reference_code,
           max(run_id) AS last_run_id, count(DISTINCT run_id) AS times_listed
    FROM listed_items GROUP BY ALL
) c
JOIN listings l USING (site_id, listing_year, listing_month, schedule_type)
WHERE l.readable AND l.run_id > last_run_id
GROUP BY 1, 2, 3, 4, 5, 6, times_listed

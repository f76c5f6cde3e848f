SELECT run_id, listing_year, listing_month, schedule_type, item_no, reference_code,
       status AS detail_status, epoch_us(r.fetched_at) - epoch_us(i.fetched_at) AS wait_micros
FROM listed_items i JOIN responses r USING (run_id, endpoint, reference_code)
WHERE r.fetched_at BETWEEN i.fetched_at AND i.fetched_at + INTERVAL 1 HOUR

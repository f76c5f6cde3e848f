SELECT run_id, endpoint, reference_code, coalesce(times, 0) AS times_listed, status,
       CASE WHEN status IS NULL THEN 'not_fetched' WHEN times IS NULL THEN 'not_listed'
            ELSE 'matched' END AS match_state
FROM (SELECT run_id, endpoint, reference_code, count(*) AS times FROM listed_items GROUP BY ALL)
FULL JOIN responses USING (run_id, endpoint, reference_code)

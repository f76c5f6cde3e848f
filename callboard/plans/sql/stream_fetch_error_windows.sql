SELECT window_start, endpoint, count(*) AS responses, count(*) FILTER (status >= 400) AS failed,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 400) / count(*) AS failed_share
FROM (
    SELECT endpoint, status,
           time_bucket(INTERVAL 6 HOUR,
                fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM responses
)
GROUP BY ALL

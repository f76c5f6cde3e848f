WITH graded AS (
    SELECT fetched_at::DATE AS fetch_day, 'listing' AS feed, status, status <> 200 AS is_failed,
           readable AS usable
    FROM listings
    UNION ALL
    SELECT fetched_at::DATE, endpoint, status, status >= 400, payload IS NOT NULL FROM responses
), landed AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, feed, count(*) AS landed_rows
    FROM (SELECT fetched_at, 'listing' AS feed FROM listing_responses
          UNION ALL SELECT fetched_at, endpoint FROM detail_responses)
    GROUP BY ALL
)
SELECT fetch_day, feed, count(*) AS responses, max(landed_rows) - count(*) AS extra_copies,
       count(*) FILTER (is_failed) AS failed, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (NOT is_failed AND NOT usable) AS broken,
       count(*) FILTER (NOT usable) / count(*) AS bad_share
FROM graded JOIN landed USING (fetch_day, feed)
GROUP BY fetch_day, feed

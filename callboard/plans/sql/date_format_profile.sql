SELECT fetch_month, shape, sum(records)::BIGINT AS record_count,
       coalesce(sum(records) FILTER (clock IS NOT NULL), 0)::BIGINT AS readable_count,
       first(clock ORDER BY records DESC, clock) FILTER (clock IS NOT NULL) AS usual_time
FROM (
    SELECT strftime(fetched_at, '%Y-%m') AS fetch_month,
           coalesce(regexp_replace(date_text, '[0-9]', '9', 'g'), '(null)') AS shape,
           strftime(show_date, '%H:%M') AS clock, count(*) AS records
    FROM judged_records GROUP BY ALL
)
GROUP BY fetch_month, shape

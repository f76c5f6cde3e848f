SELECT schedule_type, reference_code, count(*) AS failures, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, last(status ORDER BY seq) AS last_status,
       max(last_pass) IS NOT NULL AS ever_passed
FROM (
    SELECT *, max(seq) FILTER (outcome IN ('accepted', 'out_of_scope'))
                  OVER (PARTITION BY schedule_type, reference_code) AS last_pass
    FROM judged_items
)
WHERE seq > coalesce(last_pass, 0)
GROUP BY schedule_type, reference_code

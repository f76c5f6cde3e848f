WITH claims AS (
    SELECT *, row_number() OVER w AS place, lag(flag) OVER w AS earlier_flag
    FROM (
        SELECT schedule_id, NULL AS record_id, if(event_type = 'EVENT', 'E', 'S') AS flag,
               reference_code AS code
        FROM shows
        UNION ALL
        SELECT schedule_id, record_id, if(schedule_type = 'EVENT', 'E', 'S'), code FROM accepted
    )
    WINDOW w AS (PARTITION BY schedule_id ORDER BY record_id NULLS FIRST)
)
SELECT schedule_id, count(*) FILTER (flag = 'S') AS show_claims,
       count(*) FILTER (flag = 'E') AS event_claims,
       count(*) FILTER (flag <> earlier_flag) AS flips,
       count(DISTINCT code) AS codes, count(record_id) < count(*) AS is_stored,
       arg_max(flag, place) AS final_flag
FROM claims GROUP BY schedule_id HAVING count(DISTINCT flag) = 2

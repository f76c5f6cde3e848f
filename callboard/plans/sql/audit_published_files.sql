WITH checked AS (
    SELECT file_path,
           strftime(make_timestamp(epoch_seconds * 1000000), '%Y-%m') <> month_key AS is_misfiled,
           epoch_seconds < lag(epoch_seconds)
                OVER (PARTITION BY file_path ORDER BY tuple_no) AS is_early,
           count(*) OVER (PARTITION BY schedule_id) > 1 AS is_repeated
    FROM published_tuples
), counted AS (
    SELECT file_path, count(is_repeated) AS sound_tuples,
           max(len(elements)) - count(is_repeated) AS unsound_tuples,
           count(*) FILTER (is_misfiled) AS wrong_month, count(*) FILTER (is_early) AS order_breaks,
           count(*) FILTER (is_repeated) AS repeated_ids
    FROM monthly_files LEFT JOIN checked USING (file_path)
    WHERE elements IS NOT NULL GROUP BY file_path
)
SELECT file_path,
       CASE WHEN month_key IS NULL THEN 'stray' WHEN elements IS NULL THEN 'unreadable'
            WHEN unsound_tuples + wrong_month + order_breaks + repeated_ids > 0 THEN 'faulty'
            ELSE 'ok' END AS verdict,
       counted.* EXCLUDE (file_path)
FROM monthly_files LEFT JOIN counted USING (file_path)

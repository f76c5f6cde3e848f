WITH months AS (
    SELECT run_id, min(record_id) AS first_seen,
           '- ' || date_text[:7] || ': ' || count(*) || ' new schedules' AS line
    FROM record_differences WHERE is_new GROUP BY run_id, date_text[:7]
), messages AS (
    SELECT run_id, NULL AS record_id,
           '**[NEW DATA]** Schedules added this sync:' || chr(10)
           || string_agg(line, chr(10) ORDER BY first_seen) AS content
    FROM months GROUP BY run_id
    UNION ALL
    SELECT run_id, record_id, concat_ws(
        chr(10),
        '**[UPDATE] ' || schedule_type || ' ' || code || ' (' || coalesce(title, 'None') || ')**',
        if(title_changed, '- Title: `' || coalesce(old_title, 'None')
           || '` -> `' || coalesce(title, 'None') || '`', NULL),
        if(date_changed, '- Date: `'
             || coalesce(strftime(old_date, '%Y-%m-%dT%H:%M:%S+00:00'), 'None')
           || '` -> `' || date_text || '`', NULL),
        if(len(added) > 0, '- Members Added (IDs): {' || array_to_string(added, ', ') || '}', NULL),
        if(len(removed) > 0,
           '- Members Removed (IDs): {' || array_to_string(removed, ', ') || '}', NULL))
    FROM record_differences WHERE title_changed OR date_changed OR roster_changed
)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY record_id NULLS FIRST))::INT AS message_no,
       content
FROM messages

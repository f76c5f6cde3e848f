SELECT record_id, run_id, schedule_id, if(is_new, 'new', 'updated') AS change_kind,
       if(is_new, 1, (bool_or(is_new) OVER (PARTITION BY run_id))::INT
           + row_number() OVER (PARTITION BY run_id, is_new ORDER BY record_id))::INT AS message_no,
       if(is_new, '**[NEW DATA]** Schedules added this sync:',
          '**[UPDATE] ' || schedule_type || ' ' || code || ' (' || coalesce(title, 'None') || ')**'
       ) AS heading
FROM record_differences
WHERE is_new OR title_changed OR date_changed OR roster_changed

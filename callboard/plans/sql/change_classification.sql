SELECT record_id, run_id, schedule_id,
       CASE WHEN is_new THEN 'new'
            WHEN title_changed OR date_changed OR roster_changed THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       title_changed, date_changed, roster_changed
FROM record_differences

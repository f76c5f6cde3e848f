SELECT record_id, schedule_id,
       row_number() OVER (PARTITION BY schedule_id ORDER BY record_id) AS change_no,
       if(is_first, 'new', 'updated') AS change_kind,
       if(is_first, '', concat_ws(',', if(title_changed, 'title', NULL),
            if(date_changed, 'date', NULL),
                                  if(roster_changed, 'roster', NULL))) AS changed_fields
FROM record_differences WHERE is_first OR title_changed OR date_changed OR roster_changed

SELECT record_id, change.name AS field_name, schedule_id, change_no::INT AS change_no,
       change.old AS old_value, change.new AS new_value
FROM (
    SELECT record_id, schedule_id, unnest(changes) AS change,
           generate_subscripts(changes, 1) AS change_no
    FROM (
        SELECT record_id, schedule_id, [c FOR c IN [
            {'name': 'title', 'applies': title_changed, 'old': old_title, 'new': title},
            {'name': 'date', 'applies': date_changed,
             'old': strftime(old_date, '%Y-%m-%dT%H:%M:%S+00:00'),
             'new': strftime(show_date, '%Y-%m-%dT%H:%M:%S+00:00')},
            {'name': 'members_added', 'applies': len(added) > 0,
             'old': NULL, 'new': array_to_string(added, ',')},
            {'name': 'members_removed', 'applies': len(removed) > 0,
             'old': array_to_string(removed, ','), 'new': NULL}
        ] IF c.applies] AS changes
        FROM record_differences WHERE NOT is_new
    )
)

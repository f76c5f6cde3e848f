SELECT 'shows' AS table_name, schedule_id::VARCHAR AS row_key,
       if(schedule_id IN (SELECT schedule_id FROM shows), 'update', 'insert') AS operation
FROM (SELECT * EXCLUDE (last_record_id) FROM merged_shows EXCEPT SELECT * FROM stored_shows)
UNION ALL
SELECT 'members', member_id::VARCHAR,
       if(member_id IN (SELECT member_id FROM members), 'update', 'insert')
FROM (SELECT * FROM merged_members EXCEPT SELECT * FROM members)
UNION ALL
SELECT 'show_members', schedule_id || ':' || member_id, 'insert'
FROM (SELECT * FROM merged_links EXCEPT SELECT * FROM show_members)
UNION ALL
SELECT 'show_members', schedule_id || ':' || member_id, 'delete'
FROM (SELECT * FROM show_members WHERE member_id IS NOT NULL EXCEPT SELECT * FROM merged_links)

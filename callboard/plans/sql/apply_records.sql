SELECT s.* EXCLUDE (last_record_id), member_id, name, member_type
FROM merged_shows s
LEFT JOIN (SELECT DISTINCT * FROM merged_links WHERE member_id IS NOT NULL) USING (schedule_id)
LEFT JOIN merged_members USING (member_id)

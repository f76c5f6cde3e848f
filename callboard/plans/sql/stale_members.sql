SELECT e.member_id, if(m.member_id IS NULL, 'missing', 'outdated') AS problem,
       m.name AS synced_name, m.member_type AS synced_type,
       e.name AS seen_name, e.member_type AS seen_type
FROM (
    SELECT * FROM cast_entries
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY record_id DESC, entry_no DESC) = 1
) e
LEFT JOIN merged_members m ON m.member_id = e.member_id
WHERE m.member_id IS NULL OR (m.name, m.member_type) IS DISTINCT FROM (e.name, e.member_type)

SELECT t.file_path, tuple_no, t.member_id, schedule_id, title,
       d.member_id IS NOT NULL AS resolved, d.name
FROM (SELECT *, unnest(list_distinct(ids)) AS member_id FROM published_tuples) t
LEFT JOIN dictionary_entries d
       ON d.member_id = t.member_id
      AND d.file_path = split_part(t.file_path, '/', 1) || '/api/members/members.json'

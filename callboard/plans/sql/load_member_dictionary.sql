SELECT member_id, last(name ORDER BY modified_at, file_path) AS name,
       last(file_path ORDER BY modified_at, file_path) AS file_path,
       count(*) AS file_count, count(DISTINCT name) AS name_count
FROM dictionary_entries GROUP BY member_id

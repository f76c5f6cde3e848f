-- The keys of the published dictionaries that are plain decimal ids with a string or null.
SELECT file_path, modified_at, try_cast(e.key AS BIGINT) AS member_id, e.value ->> '$' AS name
FROM (SELECT *, if(json_valid(content), content, NULL) AS doc FROM member_files) f,
     json_each(f.doc) e
WHERE json_type(f.doc) = 'OBJECT' AND regexp_full_match(e.key, '0|-?[1-9][0-9]*')
  AND member_id IS NOT NULL AND e.type IN ('VARCHAR', 'NULL')

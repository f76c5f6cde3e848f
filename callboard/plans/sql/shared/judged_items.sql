-- The listed items with their payload fields and what becomes of them.
SELECT i.*, p.status, p.schedule_id, p.code, p.title, p.show_date,
       list_sort(list_distinct(
           [try_cast(e ->> '$.member_id' AS BIGINT) FOR e IN entries])) AS roster,
       CASE
           WHEN p.status IS NULL OR p.status >= 400 THEN 'fetch_failed'
           WHEN payload IS NULL THEN 'bad_payload'
           WHEN schedule_type = 'EVENT' AND is_in_theater IS NOT TRUE THEN 'out_of_scope'
           WHEN p.schedule_id IS NULL OR p.code IS NULL
                OR coalesce(title_type, '') NOT IN ('VARCHAR', 'NULL') THEN 'missing_field'
           WHEN p.show_date IS NULL THEN 'bad_date'
           WHEN members_type <> 'ARRAY' OR len(entries) <> len([
               e FOR e IN entries
               IF json_type(e, '$.member_id') LIKE '%BIGINT'
                  AND try_cast(e ->> '$.member_id' AS BIGINT) IS NOT NULL
                  AND json_type(e, '$.name') IN ('VARCHAR', 'NULL')
                  AND json_type(e, '$.type') IN ('VARCHAR', 'NULL')]) THEN 'bad_roster'
           ELSE 'accepted'
       END AS outcome
FROM listed_items i LEFT JOIN payload_fields p USING (run_id, endpoint, reference_code)

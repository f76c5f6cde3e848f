-- The decoded records, copies once, with what becomes of them.
SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
       if(schedule_type = 'EVENT', event_id, theater_show_id) AS schedule_id,
       coalesce(list_sort(list_distinct([m.member_id FOR m IN members])), []) AS roster,
       CASE
           WHEN schedule_type = 'EVENT' AND is_in_theater IS NOT TRUE THEN 'out_of_scope'
           WHEN schedule_id IS NULL OR code IS NULL THEN 'missing_field'
           WHEN show_date IS NULL THEN 'bad_date'
           WHEN len([1 FOR m IN members IF m.member_id IS NULL]) > 0 THEN 'bad_roster'
           ELSE 'accepted'
       END AS outcome
FROM (SELECT DISTINCT * FROM detail_records) LEFT JOIN instants USING (date_text)

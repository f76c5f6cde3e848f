WITH published AS (
    SELECT * FROM published_tuples
    QUALIFY row_number() OVER (
        PARTITION BY month_key, schedule_id
        ORDER BY modified_at DESC, file_path DESC, tuple_no DESC) = 1
)
SELECT month_key, schedule_id,
       CASE WHEN s.ids IS NULL THEN 'only_published' WHEN p.ids IS NULL THEN 'only_stored'
            ELSE 'differs' END AS drift,
       if(drift <> 'differs', '', concat_ws(
           ',',
           if(p.reference_code IS DISTINCT FROM s.reference_code, 'code', NULL),
           if(p.title IS DISTINCT FROM s.title, 'title', NULL),
           if(p.epoch_seconds <> s.epoch_seconds, 'date', NULL),
           if(p.type_flag <> s.type_flag, 'flag', NULL),
           if(list_has_all(p.ids, s.ids) AND list_has_all(s.ids, p.ids), NULL, 'members'))) AS slots
FROM published p FULL JOIN exported_tuples s USING (month_key, schedule_id)
WHERE month_key >= '2024-01'
  AND month_key IN (SELECT month_key FROM monthly_files WHERE elements IS NOT NULL)
  AND (drift <> 'differs' OR slots <> '')

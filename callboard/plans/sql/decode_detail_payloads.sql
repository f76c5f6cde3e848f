SELECT run_id, endpoint, reference_code, schedule_id, code, title,
       title_type IS NOT NULL AS has_title, show_date, is_in_theater,
       CASE coalesce(members_type, '') WHEN '' THEN 'absent' WHEN 'NULL' THEN 'json_null'
            WHEN 'ARRAY' THEN 'array' ELSE 'other' END AS roster_state,
       if(roster_state IN ('absent', 'array'), len(entries), NULL)::INT AS entry_count
FROM payload_fields WHERE payload IS NOT NULL

SELECT record_id, 'type' AS field_name, schedule_id, old_type AS old_value,
       schedule_type AS new_value
FROM compared_records WHERE NOT is_new AND old_type <> schedule_type
UNION ALL
SELECT record_id, 'code', schedule_id, old_code, code
FROM compared_records WHERE NOT is_new AND old_code IS DISTINCT FROM code

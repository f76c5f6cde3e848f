SELECT schedule_id, month_key,
       row_number() OVER (PARTITION BY month_key ORDER BY show_date, schedule_id) AS tuple_no,
       reference_code, title, epoch_seconds, type_flag, array_to_string(ids, ',') AS member_ids
FROM exported_tuples

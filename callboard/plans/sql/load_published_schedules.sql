SELECT file_path, tuple_no, month_key, schedule_id, reference_code, title, epoch_seconds, type_flag,
       array_to_string(ids, ',') AS member_ids
FROM published_tuples

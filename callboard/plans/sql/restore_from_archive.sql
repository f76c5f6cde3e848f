SELECT schedule_id, reference_code, title, make_timestamp(epoch_seconds * 1000000) AS show_date,
       if(type_flag = 'E', 'EVENT', 'SHOW') AS event_type,
       array_to_string(list_sort(list_distinct(ids)), ',') AS member_ids
FROM published_tuples ANTI JOIN shows USING (schedule_id)
QUALIFY row_number() OVER (
    PARTITION BY schedule_id ORDER BY modified_at DESC, file_path DESC, tuple_no DESC) = 1

SELECT * EXCLUDE (ids, show_date), array_to_string(ids, ',') AS member_ids FROM exported_tuples

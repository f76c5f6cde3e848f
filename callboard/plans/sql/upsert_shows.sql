SELECT * EXCLUDE (last_record_id) FROM merged_shows

SELECT record_id, entry_no, schedule_id, member_id, name, member_type, is_last FROM cast_entries

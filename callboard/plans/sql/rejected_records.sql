SELECT record_id, run_id, schedule_type, code, outcome AS reason
FROM judged_records WHERE outcome NOT IN ('accepted', 'out_of_scope')

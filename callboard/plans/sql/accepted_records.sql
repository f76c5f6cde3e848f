SELECT record_id, run_id, schedule_id, code AS reference_code, title, show_date,
       schedule_type AS event_type, array_to_string(roster, ',') AS member_ids
FROM accepted

SELECT w.record_id, w.schedule_id, array_to_string(w.old_roster, ',') AS lost_ids,
       r.record_id AS refilled_record_id, r.roster = w.old_roster AS same_cast
FROM compared_records w
ASOF LEFT JOIN (SELECT * FROM accepted WHERE len(roster) > 0) r
     ON r.schedule_id = w.schedule_id AND w.record_id < r.record_id
WHERE len(w.roster) = 0 AND len(w.old_roster) > 0

SELECT schedule_id, record_id,
       array_to_string([m FOR m IN roster IF NOT list_contains(stored, m)], ',') AS added_ids,
       array_to_string([m FOR m IN stored IF NOT list_contains(roster, m)], ',') AS removed_ids,
       len(list_intersect(roster, stored))::INT AS kept
FROM (
    SELECT a.*, coalesce(r.roster, []) AS stored
    FROM accepted a SEMI JOIN shows USING (schedule_id) LEFT JOIN stored_rosters r
         USING (schedule_id)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY a.schedule_id)
)
WHERE roster <> stored

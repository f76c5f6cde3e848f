WITH final AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT schedule_id, f.show_date, a.record_id AS advance_record_id, f.record_id AS final_record_id,
       array_to_string([m FOR m IN f.roster IF NOT list_contains(a.roster, m)], ',') AS added_ids,
       array_to_string([m FOR m IN a.roster IF NOT list_contains(f.roster, m)], ',') AS removed_ids
FROM final f JOIN accepted a USING (schedule_id)
WHERE a.fetched_at <= f.show_date
QUALIFY a.roster <> f.roster AND row_number() OVER (
    PARTITION BY schedule_id ORDER BY a.fetched_at DESC, a.record_id DESC) = 1

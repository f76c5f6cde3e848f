-- The links after the accepted records.
WITH touched AS (
    SELECT schedule_id, arg_max(roster, record_id) AS roster
    FROM compared_records GROUP BY schedule_id HAVING bool_or(roster <> old_roster)
)
SELECT * FROM show_members ANTI JOIN touched USING (schedule_id)
UNION ALL
SELECT schedule_id, unnest(roster) FROM touched

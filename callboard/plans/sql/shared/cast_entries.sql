-- The cast entries of the accepted records, and whether their record replaces its roster.
SELECT *, entry_no = max(entry_no) OVER (PARTITION BY record_id, member_id) AS is_last
FROM (
    SELECT record_id, fetched_at, schedule_id, roster <> old_roster AS writes,
           generate_subscripts(members, 1)::INT AS entry_no, unnest(members, recursive := true)
    FROM compared_records
)

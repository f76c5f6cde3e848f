WITH writes AS (
    SELECT i.* FROM classified_items i LEFT JOIN stored_rosters r USING (schedule_id)
    QUALIFY i.roster <> coalesce(
        lag(i.roster) OVER (PARTITION BY schedule_id ORDER BY seq), r.roster, [])
), links AS (
    SELECT * FROM show_members ANTI JOIN writes USING (schedule_id)
    UNION ALL
    SELECT schedule_id, unnest(arg_max(roster, seq)) FROM writes GROUP BY schedule_id
), casts AS (
    SELECT schedule_id, string_agg(member_id, ',' ORDER BY member_id) AS member_ids
    FROM links
    WHERE member_id IN (SELECT member_id FROM members UNION SELECT unnest(roster) FROM writes)
    GROUP BY schedule_id
)
SELECT schedule_id, strftime(show_date, '%Y-%m') AS month_key, reference_code, title,
       epoch_us(show_date) // 1000000 AS epoch_seconds,
       if(event_type = 'EVENT', 'E', 'S') AS type_flag, coalesce(member_ids, '') AS member_ids
FROM synced_shows LEFT JOIN casts USING (schedule_id)
WHERE show_date >= '2024-01-01'
  AND EXISTS (SELECT 1 FROM classified_items WHERE change_kind <> 'unchanged')

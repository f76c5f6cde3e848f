SELECT removed[1] AS out_member_id, added[1] AS in_member_id, count(*) AS substitutions,
       count(DISTINCT schedule_id) AS schedules, max(fetched_at) AS last_seen
FROM record_differences WHERE NOT is_first AND len(removed) = 1 AND len(added) = 1 GROUP BY ALL

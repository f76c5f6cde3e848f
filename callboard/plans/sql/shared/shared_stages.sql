-- Per ordered pair of different members, the shows in which both appear.
SELECT a.member_id, b.member_id AS partner_id, count(*) AS shared_shows
FROM stage_appearances a JOIN stage_appearances b USING (schedule_id)
WHERE a.member_id <> b.member_id
GROUP BY ALL

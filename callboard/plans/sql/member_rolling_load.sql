WITH days AS (SELECT member_id, stage_day, count(*) AS on_day FROM stage_appearances GROUP BY ALL)
SELECT member_id, d.stage_day, d.on_day,
       (sum(e.on_day) FILTER (d.stage_day - e.stage_day < 7))::BIGINT AS last_7_days,
       (sum(e.on_day) FILTER (d.stage_day - e.stage_day < 28))::BIGINT AS last_28_days,
       sum(e.on_day)::BIGINT AS career_total
FROM days d JOIN days e USING (member_id)
WHERE e.stage_day <= d.stage_day
GROUP BY ALL

WITH days AS (
    SELECT member_id, stage_day, count(*) AS on_day,
           stage_day - lag(stage_day) OVER (PARTITION BY member_id ORDER BY stage_day) AS pause
    FROM stage_appearances GROUP BY member_id, stage_day
)
SELECT member_id, spell_no::INT AS spell_no, min(stage_day) AS first_day,
       max(stage_day) AS last_day,
       sum(on_day)::BIGINT AS appearances, (max(pause) FILTER (pause > 30))::INT AS break_days
FROM (
    SELECT *, 1 + count(*) FILTER (pause > 30)
                      OVER (PARTITION BY member_id ORDER BY stage_day) AS spell_no
    FROM days
)
GROUP BY member_id, spell_no

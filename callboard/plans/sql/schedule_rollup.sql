SELECT coalesce(month_key, year_key, 'ALL') AS period_key, coalesce(flag, 'ALL') AS type_flag,
       count(DISTINCT schedule_id) AS schedules, count(*) - count(member_id) AS empty_casts,
       count(member_id) AS appearances, count(DISTINCT member_id) AS performers
FROM (
    SELECT schedule_id, month_key, month_key[:4] AS year_key, type_flag AS flag FROM exported_tuples
)
LEFT JOIN known_casts USING (schedule_id)
GROUP BY ROLLUP (year_key, month_key), ROLLUP (flag)
HAVING count(*) > 0

WITH monthly AS (
    SELECT member_id, date_trunc('month', show_date) AS month_start, count(*) AS appearances
    FROM stage_appearances GROUP BY ALL
)
SELECT strftime(m.month_start, '%Y-%m') AS month_key,
       (row_number() OVER (
           PARTITION BY m.month_start ORDER BY m.appearances DESC, m.member_id))::INT AS place,
       m.member_id, name, m.appearances, coalesce(p.appearances, 0) AS previous_appearances,
       m.appearances / (SELECT count(*) FROM stored_shows
                        WHERE date_trunc('month', show_date) = m.month_start) AS share
FROM monthly m
JOIN members USING (member_id)
LEFT JOIN monthly p ON p.member_id = m.member_id
     AND p.month_start = m.month_start - INTERVAL 1 MONTH
QUALIFY place <= 10

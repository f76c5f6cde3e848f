SELECT member_id, year(show_date)::INT AS show_year, name,
       count(*) FILTER (event_type IS DISTINCT FROM 'EVENT') AS show_count,
       count(*) FILTER (event_type = 'EVENT') AS event_count,
       count(DISTINCT stage_day) AS stage_days,
       min(show_date) AS first_date, max(show_date) AS last_date,
       count(DISTINCT title) AS title_count,
       first(title ORDER BY played DESC, title) FILTER (title IS NOT NULL) AS top_title
FROM (
    SELECT *, count(*) OVER (PARTITION BY member_id, year(show_date), title) AS played
    FROM stage_appearances
)
JOIN members USING (member_id)
GROUP BY 1, 2, 3

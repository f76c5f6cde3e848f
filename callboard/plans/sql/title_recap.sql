WITH performed AS (
    SELECT *, show_date::DATE - lag(show_date::DATE)
                  OVER (PARTITION BY title ORDER BY show_date) AS pause,
           (SELECT count(*) FROM known_casts k WHERE k.schedule_id = s.schedule_id) AS cast_size
    FROM stored_shows s WHERE title IS NOT NULL AND show_date IS NOT NULL
)
SELECT title, count(*) AS performances, min(show_date) AS first_date, max(show_date) AS last_date,
       nullif(max(pause), 0)::INT AS longest_pause_days,
       (SELECT count(DISTINCT member_id) FROM performed o JOIN known_casts USING (schedule_id)
        WHERE o.title = p.title) AS performers,
       avg(nullif(cast_size, 0)) AS mean_cast
FROM performed p GROUP BY title

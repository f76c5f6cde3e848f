SELECT *, (last_day - first_day + 1)::INT AS gap_days,
       (SELECT count(*) FROM listings l
        WHERE l.site_id = g.site_id AND l.schedule_type = g.schedule_type
          AND l.fetched_at::DATE BETWEEN g.first_day AND g.last_day) AS attempts
FROM (
    SELECT site_id, schedule_type,
           lag(covered) OVER (
               PARTITION BY site_id, schedule_type ORDER BY covered) + 1 AS first_day,
           covered - 1 AS last_day
    FROM (SELECT DISTINCT site_id, schedule_type, fetched_at::DATE AS covered
          FROM listings WHERE readable)
) g
WHERE first_day <= last_day

-- The distinct links between a stored member and a dated, stored show.
SELECT *, show_date::DATE AS stage_day
FROM known_casts JOIN stored_shows USING (schedule_id)
WHERE show_date IS NOT NULL

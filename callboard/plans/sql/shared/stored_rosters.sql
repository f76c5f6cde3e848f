-- The set of member ids linked to each schedule id, known or not.
SELECT schedule_id, list_sort(list(DISTINCT member_id)) AS roster
FROM show_members
WHERE schedule_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY schedule_id

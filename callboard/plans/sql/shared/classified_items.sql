-- The accepted items as new, updated or unchanged.
SELECT i.*, CASE
           WHEN lag(seq) OVER w IS NULL AND s.schedule_id IS NULL THEN 'new'
           WHEN (i.title, i.show_date, i.roster) IS DISTINCT FROM if(
               lag(seq) OVER w IS NULL,
               (s.title, s.show_date, coalesce(r.roster, [])),
               lag((i.title, i.show_date, i.roster)) OVER w) THEN 'updated'
           ELSE 'unchanged'
       END AS change_kind
FROM judged_items i
LEFT JOIN stored_shows s ON s.schedule_id = i.schedule_id
LEFT JOIN stored_rosters r ON r.schedule_id = i.schedule_id
WHERE outcome = 'accepted'
WINDOW w AS (PARTITION BY i.schedule_id ORDER BY seq)

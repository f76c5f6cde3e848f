WITH items AS (
    SELECT * FROM judged_items WHERE listing_year = 2025 AND listing_month = 3
), accepted_items AS (
    SELECT seq, lag(seq) OVER w IS NULL AND s.schedule_id IS NULL AS is_new,
           (i.title, i.show_date, i.roster) IS DISTINCT FROM if(
               lag(seq) OVER w IS NULL,
               (s.title, s.show_date, coalesce(r.roster, [])),
               lag((i.title, i.show_date, i.roster)) OVER w) AS differs
    FROM items i
    LEFT JOIN stored_shows s ON s.schedule_id = i.schedule_id
    LEFT JOIN stored_rosters r ON r.schedule_id = i.schedule_id
    WHERE outcome = 'accepted'
    WINDOW w AS (PARTITION BY i.schedule_id ORDER BY seq)
)
SELECT run_id, count(outcome) AS listed,
       count(*) FILTER (outcome = 'out_of_scope') AS out_of_scope,
       count(*) FILTER (outcome NOT IN ('out_of_scope', 'accepted')) AS rejected,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS updated,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       inserted + updated > 0 AS has_changes
FROM (SELECT DISTINCT run_id FROM listings WHERE listing_year = 2025 AND listing_month = 3)
LEFT JOIN items USING (run_id)
LEFT JOIN accepted_items USING (seq)
GROUP BY run_id

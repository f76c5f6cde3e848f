WITH seats AS (
    SELECT schedule_id, len(roster) AS size, unnest(roster) AS member_id
    FROM stored_rosters SEMI JOIN shows USING (schedule_id) WHERE len(roster) >= 5
)
SELECT a.schedule_id, b.schedule_id AS other_id, count(*)::INT AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM seats a JOIN seats b USING (member_id)
WHERE a.schedule_id < b.schedule_id
GROUP BY a.schedule_id, b.schedule_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

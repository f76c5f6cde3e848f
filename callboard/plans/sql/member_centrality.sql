WITH RECURSIVE nodes AS (
    SELECT member_id, count(*) AS partners, sum(shared_shows)::BIGINT AS strength,
           count(*) OVER () AS n
    FROM shared_stages GROUP BY member_id
), scores AS (
    SELECT 0 AS iteration, member_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, partner_id, 0.15 / n + 0.85 * sum(score * shared_shows / strength)
    FROM scores JOIN nodes USING (member_id) JOIN shared_stages USING (member_id)
    WHERE iteration < 20
    GROUP BY iteration, partner_id, n
)
SELECT member_id, partners, strength, score FROM scores JOIN nodes USING (member_id)
WHERE iteration = 20

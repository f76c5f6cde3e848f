WITH RECURSIVE totals AS (
    SELECT member_id, count(*) AS appearances FROM stage_appearances GROUP BY ALL
), close_pairs AS (
    SELECT s.member_id, partner_id
    FROM shared_stages s JOIN totals a USING (member_id) JOIN totals b ON b.member_id = partner_id
    WHERE shared_shows >= 5
         AND 5 * shared_shows >= 2 * (a.appearances + b.appearances - shared_shows)
), reached AS (
    SELECT member_id, member_id AS other_id FROM totals
    UNION
    SELECT r.member_id, partner_id FROM reached r JOIN close_pairs c ON c.member_id = r.other_id
)
SELECT member_id, min(other_id) AS team_id, count(*) AS team_size,
       (SELECT count(*) FROM close_pairs c WHERE c.member_id = r.member_id) AS close_members
FROM reached r GROUP BY member_id

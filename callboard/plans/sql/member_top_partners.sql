SELECT s.member_id,
       (row_number() OVER (
           PARTITION BY s.member_id ORDER BY shared_shows DESC, partner_id))::INT AS place,
       partner_id, m.name AS partner_name, shared_shows, shared_shows / appearances AS share
FROM shared_stages s
JOIN (SELECT member_id, count(*) AS appearances FROM stage_appearances GROUP BY ALL)
     USING (member_id)
JOIN members m ON m.member_id = partner_id
QUALIFY place <= 5

WITH RECURSIVE ties AS (
    SELECT schedule_id, nullif(reference_code, '') AS code FROM shows
    UNION SELECT schedule_id, nullif(code, '') FROM accepted
), reached AS (
    SELECT schedule_id, schedule_id AS other_id FROM ties
    UNION
    SELECT r.schedule_id, b.schedule_id
    FROM reached r JOIN ties a ON a.schedule_id = r.other_id JOIN ties b USING (code)
)
SELECT r.schedule_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
       count(DISTINCT code) AS code_count
FROM reached r JOIN ties t ON t.schedule_id = r.other_id GROUP BY r.schedule_id

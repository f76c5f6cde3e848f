WITH links AS (
    SELECT schedule_id IS NULL OR member_id IS NULL AS link_null,
           row_number() OVER (PARTITION BY schedule_id, member_id) > 1 AS link_repeated,
           schedule_id IS NOT NULL
               AND schedule_id NOT IN (SELECT schedule_id FROM shows) AS link_without_show,
           member_id IS NOT NULL
               AND member_id NOT IN (SELECT member_id FROM members) AS link_without_member
    FROM show_members
), schedules AS (
    SELECT show_date IS NULL AS undated, event_type NOT IN ('SHOW', 'EVENT') AS odd,
           count(reference_code) OVER (PARTITION BY reference_code) > 1 AS shares_code,
           NOT EXISTS (SELECT 1 FROM known_casts k WHERE k.schedule_id = s.schedule_id) AS uncast
    FROM shows s
)
SELECT unnest(['link_null', 'link_repeated', 'link_without_show',
       'link_without_member']) AS check_name,
       count(*) AS checked_rows,
       unnest([count(*) FILTER (link_null), count(*) FILTER (link_repeated),
               count(*) FILTER (link_without_show),
               count(*) FILTER (link_without_member)]) AS bad_rows
FROM links
UNION ALL
SELECT unnest(['show_without_date', 'show_odd_type', 'show_shared_code', 'show_without_cast']),
       count(*),
       unnest([count(*) FILTER (undated), count(*) FILTER (odd), count(*) FILTER (shares_code),
               count(*) FILTER (uncast)])
FROM schedules
UNION ALL
SELECT 'member_unused', count(*), count(*) - count(used.member_id)
FROM members
LEFT JOIN (SELECT DISTINCT member_id FROM show_members JOIN shows USING (schedule_id)) used
       ON used.member_id = members.member_id

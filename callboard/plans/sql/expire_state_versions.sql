WITH steps AS (
    SELECT a.*, dense_rank() OVER (ORDER BY date_trunc('month', fetched_at)) AS made_in,
           row_number() OVER w AS seq,
           a.roster <> coalesce(lag(a.roster) OVER w, r.roster, []) AS replaces
    FROM accepted a LEFT JOIN stored_rosters r ON r.schedule_id = a.schedule_id
    WINDOW w AS (PARTITION BY a.schedule_id ORDER BY fetched_at, record_id)
), kept AS (
    SELECT made_in::INT AS version_no FROM (SELECT made_in FROM steps UNION SELECT 0)
    ORDER BY 1 DESC LIMIT 2
), known AS (
    SELECT version_no, member_id FROM kept, members
    UNION
    SELECT version_no, unnest(roster) FROM kept JOIN steps ON made_in <= version_no AND replaces
), writes AS (
    SELECT schedule_id, made_in, seq, code, title, show_date, schedule_type, roster FROM steps
    UNION ALL
    SELECT schedule_id, 0, 0, reference_code, title, show_date, event_type, coalesce(roster, [])
    FROM stored_shows LEFT JOIN stored_rosters USING (schedule_id)
), states AS (
    SELECT *, first(code) OVER (PARTITION BY version_no, schedule_id ORDER BY seq) AS first_code
    FROM kept JOIN writes ON made_in <= version_no
    QUALIFY seq = max(seq) OVER (PARTITION BY version_no, schedule_id)
)
SELECT version_no, schedule_id, first_code AS reference_code, title, show_date,
       schedule_type AS event_type, array_to_string(roster, ',') AS member_ids,
       coalesce(n, 0) AS known_members
FROM states
LEFT JOIN (
    SELECT version_no, schedule_id, count(*) AS n
    FROM (SELECT version_no, schedule_id, unnest(roster) AS member_id FROM states)
    JOIN known USING (version_no, member_id)
    GROUP BY ALL
) USING (version_no, schedule_id)

SELECT title, title_key,
       first(title) OVER (PARTITION BY title_key ORDER BY show_count DESC,
            title) AS preferred_title,
       show_count, (sum(show_count) OVER (PARTITION BY title_key))::BIGINT AS key_show_count
FROM (
    SELECT title, count(*) AS show_count,
           trim(regexp_replace(lower(title), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS title_key
    FROM shows GROUP BY title
)
WHERE title_key <> ''
QUALIFY count(*) OVER (PARTITION BY title_key) > 1

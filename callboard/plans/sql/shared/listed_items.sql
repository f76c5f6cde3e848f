-- The elements of readable listings that have a non-empty string code.
SELECT run_id, listing_year, listing_month, schedule_type, site_id, fetched_at,
       item_no::INT AS item_no, element ->> '$.reference_code' AS reference_code,
       if(schedule_type = 'EVENT', 'events', 'theater-shows') AS endpoint,
       row_number() OVER (
           ORDER BY run_id, listing_year, listing_month, schedule_type DESC, item_no) AS seq
FROM (
    SELECT *, unnest(json_extract(doc, '$.data[*]')) AS element,
           generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS item_no
    FROM listings WHERE readable
)
WHERE json_type(element, '$.reference_code') = 'VARCHAR' AND (element ->> '$.reference_code') <> ''

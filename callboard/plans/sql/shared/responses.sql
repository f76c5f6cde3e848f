-- The detail responses, copies once, with the payload of those that have one.
SELECT *, if(status < 400 AND json_type(doc, '$.data') = 'OBJECT',
             json_extract(doc, '$.data'), NULL) AS payload
FROM (
    SELECT DISTINCT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
           if(json_valid(body), body, NULL) AS doc
    FROM detail_responses
)

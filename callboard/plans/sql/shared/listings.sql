-- The listing responses, copies once, and whether each is readable.
SELECT *, coalesce(status = 200 AND json_type(doc) = 'OBJECT'
                   AND coalesce(json_type(doc, '$.data'), 'ARRAY') = 'ARRAY', false) AS readable
FROM (
    SELECT DISTINCT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
           if(json_valid(body), body, NULL) AS doc
    FROM listing_responses
)

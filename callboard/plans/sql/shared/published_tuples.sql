-- The sound tuples of the readable monthly files.
SELECT file_path, modified_at, month_key, tuple_no::INT AS tuple_no,
       try_cast(t ->> 0 AS BIGINT) AS schedule_id, t ->> 1 AS reference_code, t ->> 2 AS title,
       try_cast(t ->> 3 AS BIGINT) AS epoch_seconds, t ->> 4 AS type_flag,
       [try_cast(m::VARCHAR AS BIGINT) FOR m IN json_extract(t, '$[5][*]')
        IF json_type(m) LIKE '%BIGINT'] AS ids
FROM (
    SELECT file_path, modified_at, month_key, unnest(elements) AS t,
           generate_subscripts(elements, 1) AS tuple_no
    FROM monthly_files
)
WHERE json_array_length(t) = 6
  AND json_type(t, '$[0]') LIKE '%BIGINT' AND schedule_id IS NOT NULL
  AND json_type(t, '$[1]') IN ('VARCHAR', 'NULL') AND json_type(t, '$[2]') IN ('VARCHAR', 'NULL')
  AND json_type(t, '$[3]') LIKE '%BIGINT' AND epoch_seconds IS NOT NULL
  AND type_flag IN ('E', 'S')
  AND json_type(t, '$[5]') = 'ARRAY' AND list_count(ids) = json_array_length(t, '$[5]')

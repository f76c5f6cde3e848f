-- The published files with the month of their name and, if readable, their array's elements.
SELECT *, if(month_key IS NOT NULL AND json_type(doc, '$.schedules') = 'ARRAY',
             json_extract(doc, '$.schedules[*]'), NULL) AS elements
FROM (
    SELECT file_path, modified_at, if(json_valid(content), content, NULL) AS doc,
           nullif(regexp_extract(
               split_part(file_path, '/', -1), '^(\d{4}-(0[1-9]|1[0-2]))\.json$', 1),
                    '') AS month_key
    FROM schedule_files
)

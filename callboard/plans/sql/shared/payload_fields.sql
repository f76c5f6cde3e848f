-- The responses with the typed fields of their payloads.
SELECT * FROM (
    SELECT *,
           if(endpoint = 'events', '$.event_id', '$.theater_show_id') AS id_path,
           if(json_type(payload, id_path) LIKE '%BIGINT',
              try_cast(payload ->> id_path AS BIGINT), NULL) AS schedule_id,
           if(json_type(payload, '$.code') = 'VARCHAR', payload ->> '$.code', NULL) AS code,
           json_type(payload, '$.title') AS title_type,
           if(title_type = 'VARCHAR', payload ->> '$.title', NULL) AS title,
           payload ->> '$.date' AS date_text,
           if(json_type(payload, '$.is_in_theater') = 'BOOLEAN',
              (payload ->> '$.is_in_theater') = 'true', NULL) AS is_in_theater,
           json_type(payload, '$.members') AS members_type,
           json_extract(payload, '$.members[*]') AS entries
    FROM responses
) LEFT JOIN instants USING (date_text)

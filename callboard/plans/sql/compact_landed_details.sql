SELECT endpoint, reference_code, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS responses, status, sha256(body) AS body_sha256
FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, reference_code ORDER BY run_id)
              - row_number() OVER (
                  PARTITION BY endpoint, reference_code, status, body ORDER BY run_id) AS stretch
    FROM responses
)
GROUP BY endpoint, reference_code, status, body, stretch

SELECT schedule_id, if(left_in IS NULL, 'delisted', 'left_scope') AS reason, title, show_date,
       array_to_string(roster, ',') AS member_ids, run_id AS last_run_id,
       coalesce(left_in, missed_in) AS evidence_run_id
FROM (
    SELECT i.*,
           (SELECT min(o.run_id) FROM judged_items o
            WHERE i.schedule_type = 'EVENT' AND o.outcome = 'out_of_scope'
              AND o.schedule_id = i.schedule_id AND o.seq > i.seq) AS left_in,
           if(i.seq = (SELECT max(o.seq) FROM listed_items o
                       WHERE o.reference_code = i.reference_code),
              (SELECT min(l.run_id) FROM listings l
               WHERE l.readable AND l.run_id > i.run_id AND l.site_id = i.site_id
                 AND l.listing_year = i.listing_year AND l.listing_month = i.listing_month
                 AND l.schedule_type = i.schedule_type), NULL) AS missed_in
    FROM (
        SELECT * FROM classified_items QUALIFY seq = max(seq) OVER (PARTITION BY schedule_id)
    ) i
)
WHERE coalesce(left_in, missed_in) IS NOT NULL

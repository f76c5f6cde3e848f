SELECT run_id, listing_year, listing_month, schedule_type, item_no, reference_code,
       (row_number() OVER (PARTITION BY run_id ORDER BY seq))::INT AS run_order
FROM listed_items

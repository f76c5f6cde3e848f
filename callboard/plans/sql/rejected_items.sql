SELECT run_id, listing_year, listing_month, schedule_type, item_no, reference_code,
       outcome AS reason
FROM judged_items WHERE outcome NOT IN ('accepted', 'out_of_scope')
UNION ALL
SELECT run_id, listing_year, listing_month, schedule_type, 0, NULL, 'bad_listing'
FROM listings WHERE status = 200 AND NOT readable

SELECT run_id, listing_year, listing_month, schedule_type, item_no, schedule_id, change_kind
FROM classified_items WHERE change_kind <> 'unchanged'

SELECT * FROM merged_links

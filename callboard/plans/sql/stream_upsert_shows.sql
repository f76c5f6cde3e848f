SELECT * FROM merged_shows

SELECT * EXCLUDE (roster), array_to_string(roster, ',') AS member_ids FROM synced_shows

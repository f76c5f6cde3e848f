SELECT * FROM merged_members

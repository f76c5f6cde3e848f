SELECT member_id, name FROM members

-- The distinct links to stored members.
SELECT DISTINCT schedule_id, member_id FROM show_members JOIN members USING (member_id)

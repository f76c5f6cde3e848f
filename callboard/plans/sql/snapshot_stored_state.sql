SELECT s.*, coalesce(array_to_string(r.roster, ','), '') AS member_ids,
       (SELECT count(*) FROM show_members l WHERE l.schedule_id = s.schedule_id) AS link_rows,
       (SELECT count(*) FROM known_casts k WHERE k.schedule_id = s.schedule_id) AS known_members
FROM stored_shows s LEFT JOIN stored_rosters r USING (schedule_id)

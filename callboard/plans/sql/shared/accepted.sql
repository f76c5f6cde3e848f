-- The records that are in scope and sound.
SELECT * FROM judged_records WHERE outcome = 'accepted'

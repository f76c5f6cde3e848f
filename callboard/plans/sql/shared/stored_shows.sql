-- The stored shows, dated in UTC wall-clock time like every instant in these files.
SELECT * REPLACE (show_date AT TIME ZONE 'UTC' AS show_date) FROM shows

-- How each accepted record differs from its predecessor.
SELECT *, NOT is_new AND title IS DISTINCT FROM old_title AS title_changed,
       NOT is_new AND show_date IS DISTINCT FROM old_date AS date_changed,
       NOT is_new AND roster <> old_roster AS roster_changed,
       [m FOR m IN roster IF NOT list_contains(old_roster, m)] AS added,
       [m FOR m IN old_roster IF NOT list_contains(roster, m)] AS removed
FROM compared_records

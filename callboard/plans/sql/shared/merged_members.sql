-- The members after the accepted records.
SELECT member_id, name, member_type
FROM (SELECT * FROM cast_entries WHERE writes UNION ALL BY NAME SELECT * FROM members)
QUALIFY row_number() OVER (
    PARTITION BY member_id ORDER BY record_id DESC NULLS LAST, entry_no DESC) = 1

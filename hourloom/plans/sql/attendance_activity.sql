SELECT * EXCLUDE (row_id)
FROM (SELECT row_id, member_id, joining_date FROM roster_entries WHERE member_id <> '')
JOIN wide_activity USING (row_id)

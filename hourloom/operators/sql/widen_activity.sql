SELECT * EXCLUDE (row_id)
FROM (SELECT row_id, member_id, joining_date FROM numbered_roster)
JOIN wide_activity USING (row_id)

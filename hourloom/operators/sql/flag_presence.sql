SELECT * EXCLUDE (row_id)
FROM (SELECT row_id, member_id, joining_date FROM numbered_roster)
JOIN (PIVOT grid_cells ON column_name USING first(present) GROUP BY row_id) USING (row_id)

SELECT * EXCLUDE (row_id)
FROM (
    SELECT @identity, sum(effective_work_hour) AS effective_work_hour FROM year_records GROUP BY ALL
)
LEFT JOIN (SELECT row_id, member_id, joining_date FROM roster_entries) USING (member_id)
LEFT JOIN wide_activity USING (row_id)

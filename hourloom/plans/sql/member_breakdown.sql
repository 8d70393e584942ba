SELECT * EXCLUDE (row_id)
FROM (SELECT @identity, coalesce(COLUMNS('_2026_'), 0) FROM wide_metrics)
LEFT JOIN (SELECT row_id, member_id, joining_date FROM roster_entries) USING (member_id)
LEFT JOIN wide_activity USING (row_id)

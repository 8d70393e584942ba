SELECT * FROM report_raw ANTI JOIN winning_changes USING (entry_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at) FROM winning_changes WHERE op <> 'delete'

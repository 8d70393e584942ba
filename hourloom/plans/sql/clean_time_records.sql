SELECT entry_id, month_start, @identity, @metrics, work_date, project_code, submitted_at
FROM valid_records

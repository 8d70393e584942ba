-- Every row of the time report with its text trimmed and its metrics as numbers.
SELECT *,
       @month(month_text) AS month_start,
       effective_work_hour AS effective_hours,
       annotation_minutes + qa_minutes AS production_hours,
       @other_minutes AS other_time_tracking_hours
FROM (
    SELECT entry_id, work_date, submitted_at,
           @trimmed(report_month) AS month_text,
           @trimmed(@identity_columns),
           @trimmed(project_code) AS project_code,
           coalesce(@number(@metrics), 0),
           @number(effective_work_hour) AS typed_hours
    FROM report_raw
)

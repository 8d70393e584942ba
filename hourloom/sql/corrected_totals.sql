SELECT @identity, @month(month_text) AS month_start,
       count(*) AS records,
       sum(effective_work_hour) AS effective_hours,
       sum(annotation_minutes + qa_minutes) AS production_hours,
       sum(@other_minutes) AS other_time_tracking_hours
FROM (
    SELECT @trimmed(report_month) AS month_text, @trimmed(@identity_columns),
           coalesce(@number(@metrics), 0)
    FROM corrected_report
)
WHERE member_id <> '' AND month_start IS NOT NULL
GROUP BY ALL

WITH totals AS (
    SELECT workbook_id, @identity, @month(month_text) AS month_start,
           sum(effective_work_hour) AS effective,
           sum(annotation_minutes + qa_minutes) AS production,
           sum(@other_minutes) AS other_time
    FROM (
        SELECT workbook_id, @trimmed(report_month) AS month_text, @trimmed(@identity_columns),
               coalesce(@number(@metrics), 0)
        FROM exported_reports
    )
    WHERE member_id <> '' AND year(month_start) = 2026
    GROUP BY ALL
),
roster AS (
    SELECT workbook_id, row_no, member_id,
           cells[list_position(names, 'joining_date')] AS joining_cell,
           @trimmed(joining_cell) AS joining_text,
           coalesce(@date(joining_text)::VARCHAR, joining_text) AS joining_date
    FROM export_rows
    WHERE is_current AND kind = 'attendance' AND member_id <> ''
),
attended AS (
    SELECT workbook_id, row_no, date_trunc('month', work_date)::DATE AS month_start,
           count(*) FILTER (present) AS days
    FROM exported_days
    GROUP BY ALL
),
months AS (
    SELECT workbook_id, month_start FROM totals UNION SELECT workbook_id, month_start FROM attended
)
SELECT workbook_id, member_id, full_name, joining_date, resource_type, resource_allocation,
       @label(month_start) AS month_label,
       coalesce(effective, 0) AS effective_hours,
       coalesce(production, 0) AS production_hours,
       coalesce(other_time, 0) AS other_time_tracking_hours,
       coalesce(days, 0)::DOUBLE AS active_days,
       coalesce(days, 0)::DOUBLE * 8 AS active_hour
FROM (SELECT DISTINCT workbook_id, @identity FROM totals SEMI JOIN roster USING (workbook_id))
LEFT JOIN roster USING (workbook_id, member_id)
JOIN months USING (workbook_id)
LEFT JOIN totals USING (workbook_id, @identity, month_start)
LEFT JOIN attended USING (workbook_id, row_no, month_start)
WHERE effective <> 0 OR production <> 0 OR other_time <> 0 OR days <> 0

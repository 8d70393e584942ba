SELECT entry_id, member_id, full_name, report_month,
       CASE WHEN @trimmed(member_id) = '' THEN 'blank_member_id'
            WHEN month_text = '' THEN 'blank_month'
            WHEN @month(month_text) IS NULL THEN 'invalid_month'
            WHEN year(@month(month_text)) <> 2026 THEN 'other_year'
       END AS reason,
       coalesce(@number(effective_work_hour), 0) AS effective_hours
FROM (SELECT *, @trimmed(report_month) AS month_text FROM report_raw)
WHERE reason IS NOT NULL

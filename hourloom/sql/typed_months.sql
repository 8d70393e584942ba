SELECT entry_id, member_id, report_month, @month(month_text) AS month_start
FROM (SELECT *, @trimmed(report_month) AS month_text FROM report_raw)

SELECT * EXCLUDE (report_year, month_label)
         REPLACE (active_days::BIGINT AS active_days, active_hour::BIGINT AS active_hour)
FROM yearly_summaries
WHERE report_year = 2026
ORDER BY member_id, month_start, full_name

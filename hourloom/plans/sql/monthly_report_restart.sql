SELECT * EXCLUDE (report_year, month_start) FROM yearly_summaries WHERE report_year = 2025

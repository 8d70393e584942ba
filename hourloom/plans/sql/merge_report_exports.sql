SELECT * FROM exported_reports

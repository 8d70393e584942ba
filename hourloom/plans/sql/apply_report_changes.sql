SELECT * FROM corrected_report

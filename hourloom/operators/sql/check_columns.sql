SELECT * FROM report_raw

SELECT COLUMNS(@report_columns) FROM report_raw

SELECT coalesce(COLUMNS(@report_columns), ''), coalesce(remarks, '') AS remarks FROM report_raw

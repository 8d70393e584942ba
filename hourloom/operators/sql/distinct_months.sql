SELECT month_start FROM year_records UNION SELECT month_start FROM grid_columns

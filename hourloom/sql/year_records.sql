SELECT * FROM valid_records WHERE year(month_start) = 2026

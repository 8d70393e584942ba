SELECT * FROM typed_months WHERE year(month_start) = 2026

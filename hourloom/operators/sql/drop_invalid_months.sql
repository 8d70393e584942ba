SELECT * FROM typed_months WHERE month_start IS NOT NULL

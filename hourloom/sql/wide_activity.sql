PIVOT (SELECT row_id, @column_prefix(month_start) AS prefix, active_days AS days FROM roster_months)
ON prefix USING max(days) AS active_days, max(days * 8) AS active_days_office_hours

SELECT * EXCLUDE (silent), effective_hours / nullif(office_hours, 0) AS utilization
FROM member_month_hours

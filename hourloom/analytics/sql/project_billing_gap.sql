SELECT project_code, month_start, round(worked, 6) AS final_hours, round(billed, 6) AS billed_hours,
       round(worked - billed, 6) AS unbilled_hours,
       round(sum(worked - billed) OVER (PARTITION BY project_code ORDER BY month_start), 6)
           AS unbilled_to_date,
       billed_hours / nullif(final_hours, 0) AS billed_ratio
FROM (
    SELECT project_code, month_start, sum(final_working_hour) AS worked,
           sum(client_billing_hours) AS billed
    FROM year_records
    GROUP BY ALL
)

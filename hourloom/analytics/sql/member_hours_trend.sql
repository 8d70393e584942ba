WITH spans AS (
    SELECT member_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM year_records
    GROUP BY member_id
),
months AS (
    SELECT member_id, month_start, coalesce(sum(effective_hours), 0) AS effective_hours
    FROM spans LEFT JOIN year_records USING (member_id, month_start)
    GROUP BY ALL
)
SELECT *,
       effective_hours - lag(effective_hours) OVER in_order AS hours_change,
       avg(effective_hours) OVER (in_order ROWS 2 PRECEDING) AS three_month_mean,
       sum(effective_hours) OVER in_order AS hours_to_date
FROM months
WINDOW in_order AS (PARTITION BY member_id ORDER BY month_start)

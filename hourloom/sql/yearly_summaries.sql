-- For each report year, the summary that a run for that year publishes.
WITH totals AS (
    SELECT year(month_start) AS report_year, @identity, month_start,
           sum(effective_hours) AS effective, sum(production_hours) AS production,
           sum(other_time_tracking_hours) AS other_time
    FROM valid_records
    GROUP BY ALL
),
pairs AS (
    FROM (SELECT DISTINCT report_year, @identity FROM totals)
    LEFT JOIN (SELECT row_id, member_id, joining_date FROM roster_entries) USING (member_id)
),
months AS (SELECT month_start FROM totals UNION SELECT month_start FROM grid_columns)
SELECT report_year, member_id, full_name, joining_date, resource_type, resource_allocation,
       month_start, @label(month_start) AS month_label,
       coalesce(effective, 0) AS effective_hours,
       coalesce(production, 0) AS production_hours,
       coalesce(other_time, 0) AS other_time_tracking_hours,
       coalesce(days, 0)::DOUBLE AS active_days,
       coalesce(days, 0)::DOUBLE * 8 AS active_hour
FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM pairs)
LEFT JOIN totals USING (report_year, @identity, month_start)
LEFT JOIN (SELECT row_id, month_start, active_days AS days FROM roster_months)
     USING (row_id, month_start)
WHERE effective <> 0 OR production <> 0 OR other_time <> 0 OR days <> 0

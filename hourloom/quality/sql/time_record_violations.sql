SELECT *
FROM (
    SELECT entry_id, member_id, month_start, work_date, unnest([
               CASE WHEN least(*@metrics) < 0 THEN 'negative_metric' END,
               CASE WHEN effective_hours > 24 OR total_logged_hours > 24 THEN 'over_24_hours' END,
               CASE WHEN round(abs(
                        60 * total_logged_hours - production_hours - other_time_tracking_hours
                    ), 6) > 1 THEN 'total_mismatch' END,
               CASE WHEN date_trunc('month', work_date) <> month_start THEN 'month_mismatch' END
           ]) AS rule_name
    FROM valid_records
)
WHERE rule_name IS NOT NULL

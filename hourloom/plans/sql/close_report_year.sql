WITH facts AS (
    SELECT member_id, month_start, effective_hours AS old_hours FROM valid_records
    UNION ALL BY NAME
    SELECT member_id, month_start, @hour_measures FROM corrected_totals
    UNION ALL BY NAME
    SELECT member_id, month_start, work_date AS old_date FROM present_dates
    UNION ALL BY NAME
    SELECT member_id, month_start, work_date AS new_date
    FROM present_dates ANTI JOIN standing_marks USING (member_id, work_date)
    UNION ALL BY NAME
    SELECT member_id, month_start, work_date AS new_date FROM standing_marks WHERE present
)
SELECT *, 8 * present_days AS office_hours,
       effective_hours / nullif(8 * present_days, 0) AS utilization
FROM (
    SELECT member_id, month_start, coalesce(sum(old_hours), 0) AS hours_before,
           coalesce(sum(@hour_measures), 0),
           count(old_date) AS days_before, count(new_date) AS present_days
    FROM facts
    WHERE year(month_start) = 2026
    GROUP BY member_id, month_start
)

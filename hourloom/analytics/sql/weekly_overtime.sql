SELECT member_id, date_trunc('week', work_date)::DATE AS week_start,
       round(sum(hours), 6) AS logged_hours, logged_hours - 40 AS overtime_hours,
       count(*) AS days_worked, count(*) FILTER (round(hours, 6) > 8) AS long_days
FROM (
    SELECT member_id, work_date, sum(total_logged_hours) AS hours
    FROM valid_records
    WHERE work_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY member_id, week_start
HAVING logged_hours > 40

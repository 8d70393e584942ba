SELECT member_id, month_start, count(*) AS marked_days, count(*) FILTER (present) AS active_days,
       8 * active_days AS office_hours
FROM standing_marks
GROUP BY member_id, month_start

SELECT member_id, month_start,
       count(*) FILTER (lower(mark) IN ('leave', 'sick leave', 'absent', '0', '-')) AS leave_days,
       8 * count(*) FILTER (present) AS office_hours,
       office_hours - 8 * leave_days AS adjusted_hours
FROM grid_cells
WHERE member_id <> ''
GROUP BY member_id, month_start
HAVING leave_days > 0

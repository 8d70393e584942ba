SELECT calendar.work_date,
       count(member_id) FILTER (seen.work_date = calendar.work_date) AS present_members,
       count(DISTINCT member_id) FILTER (seen.work_date > calendar.work_date - 7) AS members_7d,
       count(DISTINCT member_id) AS members_28d
FROM (SELECT DISTINCT work_date FROM grid_columns) AS calendar
LEFT JOIN present_dates AS seen
       ON seen.work_date BETWEEN calendar.work_date - 27 AND calendar.work_date
GROUP BY calendar.work_date

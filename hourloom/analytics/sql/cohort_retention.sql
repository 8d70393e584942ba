SELECT cohort_month, month_start, datediff('month', cohort_month, month_start) AS months_since,
       count(*) AS cohort_members, count(active) AS active_members,
       count(active) / count(*) AS retention
FROM (SELECT member_id, date_trunc('month', joined_on)::DATE AS cohort_month FROM member_joinings)
JOIN (SELECT DISTINCT month_start FROM grid_columns) ON month_start >= cohort_month
LEFT JOIN (SELECT DISTINCT member_id, month_start, true AS active FROM present_dates)
     USING (member_id, month_start)
GROUP BY ALL

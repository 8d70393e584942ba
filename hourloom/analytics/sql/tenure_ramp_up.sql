SELECT resource_type, datediff('month', joined_on, month_start) AS tenure_month,
       count(DISTINCT member_id) AS members, sum(effective_work_hour) AS effective_hours,
       sum(total_logged_hours) AS logged_hours,
       sum(effective_work_hour) / nullif(logged_hours, 0) AS effective_share
FROM year_records JOIN member_joinings USING (member_id)
WHERE tenure_month >= 0
GROUP BY resource_type, tenure_month

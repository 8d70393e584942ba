WITH active AS (
    SELECT DISTINCT member_id, month_start,
           month_start = min(month_start) OVER (PARTITION BY member_id) AS is_new
    FROM present_dates
),
before AS (
    SELECT member_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
)
SELECT month_start,
       count(is_new) AS active_members,
       count(*) FILTER (is_new) AS new_members,
       count(is_new) FILTER (was_active) AS staying_members,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_members,
       count(*) FILTER (was_active AND is_new IS NULL) AS lost_members
FROM (SELECT DISTINCT month_start FROM grid_columns)
LEFT JOIN (FROM active FULL JOIN before USING (member_id, month_start)) USING (month_start)
GROUP BY month_start

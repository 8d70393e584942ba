SELECT coalesce(project_code, '') AS project_code, month_start,
       sum(office_hours * coalesce(share, 1)) AS office_hours,
       count(DISTINCT member_id) AS members
FROM member_month_hours
LEFT JOIN (
    SELECT member_id, month_start, project_code,
           effective_hours / sum(effective_hours) OVER (PARTITION BY member_id, month_start)
               AS share
    FROM year_records
    WHERE effective_hours > 0
) USING (member_id, month_start)
WHERE present_days > 0
GROUP BY ALL

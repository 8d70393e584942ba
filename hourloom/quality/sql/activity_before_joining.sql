SELECT member_id, joined_on, min(work_date) AS first_activity,
       count(*) FILTER (is_presence) AS early_days,
       count(*) FILTER (NOT is_presence) AS early_records
FROM (
    SELECT member_id, work_date, true AS is_presence FROM present_dates
    UNION ALL
    SELECT member_id, work_date, false FROM valid_records
)
JOIN member_joinings USING (member_id)
WHERE work_date < joined_on
GROUP BY ALL

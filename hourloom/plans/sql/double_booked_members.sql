SELECT member_id, date_trunc('month', work_date)::DATE AS month_start,
       count(*) AS double_booked_days, max(sites) AS most_sites,
       (8 * sum(sites - 1))::BIGINT AS excess_hours
FROM (
    SELECT member_id, work_date, count(DISTINCT workbook_id) AS sites
    FROM exported_days
    WHERE present
    GROUP BY ALL
)
WHERE sites > 1
GROUP BY ALL

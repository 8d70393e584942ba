SELECT member_id, min(work_date) AS first_date, max(work_date) AS last_date,
       count(*) AS present_days
FROM (
    SELECT *,
           count(*) FILTER (after_rest) OVER (PARTITION BY member_id ORDER BY work_date) AS streak
    FROM (
        SELECT *, work_date - lag(work_date) OVER (PARTITION BY member_id ORDER BY work_date) > 1
                  AS after_rest
        FROM present_dates
    )
)
GROUP BY member_id, streak
HAVING present_days >= 7

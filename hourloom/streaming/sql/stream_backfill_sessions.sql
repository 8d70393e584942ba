WITH paused AS (
    SELECT *, epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER in_order) > 1800e6 AS starts
    FROM valid_records
    WHERE submitted_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY member_id ORDER BY submitted_at)
)
SELECT member_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS records,
       count(DISTINCT work_date) AS work_days, sum(effective_hours) AS effective_hours
FROM (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY member_id ORDER BY submitted_at) AS sitting
    FROM paused
)
GROUP BY member_id, sitting
HAVING work_days >= 3

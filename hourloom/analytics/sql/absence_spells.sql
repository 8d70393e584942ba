SELECT member_id, work_date + 1 AS first_date,
       coalesce(back_on - 1, grid_end) AS last_date,
       last_date - work_date AS absent_days,
       back_on IS NOT NULL AS came_back
FROM (
    SELECT *, lead(work_date) OVER (PARTITION BY member_id ORDER BY work_date) AS back_on,
           (SELECT max(work_date) FROM grid_columns) AS grid_end
    FROM present_dates
)
WHERE absent_days >= 7

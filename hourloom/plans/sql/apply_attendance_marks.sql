SELECT member_id, month_start,
       count(*) FILTER (was_present) AS days_before,
       count(*) FILTER (coalesce(present, was_present)) AS days_after,
       count(mark_id) AS marked_days
FROM (
    SELECT member_id, work_date, month_start, bool_or(present) AS was_present
    FROM grid_cells
    WHERE member_id <> ''
    GROUP BY ALL
)
FULL JOIN standing_marks USING (member_id, work_date, month_start)
GROUP BY ALL

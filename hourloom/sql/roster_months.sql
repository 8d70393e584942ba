SELECT row_id, member_id, month_start, count(*) FILTER (present) AS active_days
FROM grid_cells
GROUP BY ALL

SELECT month_start, lower(mark) AS mark, count(*) AS cells, count(DISTINCT member_id) AS members,
       present AS counts_as_present
FROM grid_cells
WHERE member_id <> ''
GROUP BY ALL

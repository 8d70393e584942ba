WITH latest AS (
    SELECT export_id, workbook_id, fault,
           row_number() OVER (PARTITION BY workbook_id ORDER BY exported_at DESC, export_id DESC)
               AS age
    FROM export_headers
    WHERE kind = 'report'
    QUALIFY age <= 2
),
versions AS (
    SELECT age, workbook_id, @report_cells
    FROM export_rows JOIN latest USING (export_id, workbook_id)
),
newer AS (SELECT * EXCLUDE (age) FROM versions WHERE age = 1),
older AS (SELECT * EXCLUDE (age) FROM versions WHERE age = 2),
fates AS (
    SELECT 0 AS direction, * FROM (FROM newer INTERSECT ALL FROM older)
    UNION ALL
    SELECT 1, * FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL
    SELECT -1, * FROM (FROM older EXCEPT ALL FROM newer)
)
SELECT workbook_id,
       count(*) FILTER (direction = 0) AS kept_rows,
       count(*) FILTER (direction = 1) AS added_rows,
       count(*) FILTER (direction = -1) AS removed_rows,
       coalesce(sum(nullif(direction, 0) * @number(effective_work_hour)), 0) AS hours_change
FROM (SELECT workbook_id FROM latest WHERE fault IS NULL GROUP BY workbook_id HAVING count(*) = 2)
LEFT JOIN fates USING (workbook_id)
GROUP BY workbook_id

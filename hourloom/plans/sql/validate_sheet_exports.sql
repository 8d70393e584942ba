WITH usable AS (
    SELECT export_id
    FROM (
        SELECT *, cells[list_position(names, 'report_month')] AS month_cell,
               @trimmed(month_cell) AS month_text
        FROM export_rows
    )
    WHERE member_id <> '' AND (kind = 'attendance' OR year(@month(month_text)) = 2026)
)
SELECT export_id, workbook_id, kind,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_count = 0 THEN 'header_only'
            WHEN export_id NOT IN (FROM usable) THEN 'no_usable_rows'
            ELSE 'ok'
       END AS status,
       coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       list_count(dates) AS day_columns,
       coalesce(row_count, 0) AS data_rows
FROM export_headers

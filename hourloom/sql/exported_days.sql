SELECT workbook_id, row_no, column_no, member_id, dates[column_no] AS work_date,
       @trimmed(cells[column_no]) AS mark, @present(mark) AS present
FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM export_rows)
WHERE is_current AND kind = 'attendance' AND member_id <> '' AND work_date IS NOT NULL

SELECT workbook_id, row_no, @report_cells
FROM export_rows
WHERE is_current AND kind = 'report'

-- The data rows of the sound exports.
SELECT export_id, workbook_id, kind, is_current, row_no, names, dates, cells,
       @trimmed(id_cell) AS member_id
FROM (
    SELECT *, cells[list_position(names, 'member_id')] AS id_cell
    FROM sheet_rows JOIN export_headers USING (export_id)
    WHERE row_no > header_no AND fault IS NULL
)

-- One row per roster row and day column.
SELECT row_id, @trimmed(member_id) AS member_id, column_name, work_date, month_start, cell,
       @trimmed(cell) AS mark, @present(mark) AS present
FROM (SELECT row_id, member_id, COLUMNS('^day_') FROM numbered_roster)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^day_')))
JOIN grid_columns USING (column_name)

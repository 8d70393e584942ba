SELECT DISTINCT mark_id, @trimmed(member_id) AS member_id, work_date, @trimmed(mark) AS mark,
       marked_at
FROM attendance_marks

SELECT *, @present(mark) AS present,
       make_timestamp(epoch_us(marked_at))::DATE - work_date AS days_late
FROM trimmed_marks

SELECT *, date_trunc('month', work_date)::DATE AS month_start, @present(mark) AS present
FROM trimmed_marks
WHERE member_id <> '' AND work_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_id, work_date ORDER BY marked_at DESC, mark_id DESC
) = 1

SELECT mark_id, member_id, work_date, marked_at
FROM trimmed_marks AS made
WHERE member_id <> '' AND work_date IS NOT NULL AND @present(mark)
  AND NOT EXISTS (
      FROM valid_records AS sent
      WHERE sent.member_id = made.member_id AND sent.work_date = made.work_date
        AND abs(epoch_us(submitted_at) - epoch_us(marked_at)) <= 48 * 3600e6
  )

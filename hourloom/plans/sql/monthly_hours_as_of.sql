WITH made AS (
    FROM report_changes
    WHERE changed_at < TIMESTAMPTZ '2026-11-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
),
known AS (
    FROM report_raw ANTI JOIN made USING (entry_id)
    WHERE coalesce(submitted_at < TIMESTAMPTZ '2026-11-15 00:00:00+00', true)
    UNION ALL BY NAME
    FROM made WHERE op <> 'delete'
)
SELECT @identity, @month(month_text) AS month_start, count(*) AS records,
       sum(effective_work_hour) AS effective_hours,
       sum(annotation_minutes + qa_minutes) AS production_hours,
       sum(@other_minutes) AS other_time_tracking_hours
FROM (
    SELECT @trimmed(report_month) AS month_text, @trimmed(@identity_columns),
           coalesce(@number(@metrics), 0)
    FROM known
)
WHERE member_id <> '' AND year(month_start) = 2026
GROUP BY ALL

WITH latest AS (
    FROM valid_records
    QUALIFY entry_id IS NULL
         OR rank() OVER (PARTITION BY entry_id ORDER BY submitted_at DESC NULLS LAST) = 1
),
kept AS (SELECT DISTINCT @identity, month_start, work_date, project_code, @metrics FROM latest)
SELECT member_id, month_start, records_before, coalesce(records_left, 0) AS records_after,
       hours_before, coalesce(hours_left, 0) AS hours_after
FROM (
    SELECT member_id, month_start, count(*) AS records_before, sum(effective_hours) AS hours_before
    FROM valid_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT member_id, month_start, count(*) AS records_left, sum(effective_work_hour) AS hours_left
    FROM kept
    GROUP BY ALL
) USING (member_id, month_start)

SELECT member_id, work_date,
       CASE WHEN month_start IS NOT NULL THEN 'no_record'
            WHEN member_id IN (SELECT member_id FROM roster_entries) THEN 'not_present'
            ELSE 'not_on_roster'
       END AS issue,
       coalesce(entries, 0) AS records, coalesce(hours, 0) AS logged_hours
FROM present_dates
FULL JOIN (
    SELECT member_id, work_date, count(*) AS entries, sum(total_logged_hours) AS hours
    FROM valid_records SEMI JOIN grid_columns USING (work_date)
    GROUP BY ALL
) USING (member_id, work_date)
WHERE month_start IS NULL OR entries IS NULL

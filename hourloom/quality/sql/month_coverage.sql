SELECT month_start, @label(month_start) AS month_label,
       row_number() OVER (ORDER BY month_start) AS month_no,
       coalesce(COLUMNS(['records', 'members', 'day_columns']), 0),
       day(last_day(month_start)) - coalesce(dates, 0) AS missing_dates
FROM (
    SELECT month_start, count(*) AS records, count(DISTINCT member_id) AS members
    FROM valid_records
    GROUP BY ALL
)
FULL JOIN (
    SELECT month_start, count(*) AS day_columns, count(DISTINCT work_date) AS dates
    FROM grid_columns
    GROUP BY ALL
) USING (month_start)

WITH facts AS (
    SELECT 'main' AS site, member_id, month_start, effective_hours AS hours FROM valid_records
    UNION ALL BY NAME
    SELECT 'main' AS site, member_id, month_start, work_date FROM present_dates
    UNION ALL BY NAME
    SELECT workbook_id::VARCHAR AS site, @trimmed(member_id) AS member_id,
           @trimmed(report_month) AS month_text, @month(month_text) AS month_start,
           @number(effective_work_hour) AS hours
    FROM exported_reports
    UNION ALL BY NAME
    SELECT workbook_id::VARCHAR AS site, member_id, work_date,
           date_trunc('month', work_date)::DATE AS month_start
    FROM exported_days WHERE present
),
pooled AS (
    SELECT member_id, month_start, coalesce(sum(hours), 0) AS effective_hours,
           count(DISTINCT work_date)::DOUBLE AS active_days, count(DISTINCT site) AS sites
    FROM facts
    WHERE member_id <> '' AND month_start IS NOT NULL
    GROUP BY ALL
),
inherited AS (
    SELECT member_id, month_start, sum(hours) AS effective_hours, max(days) AS active_days
    FROM (
        SELECT @trimmed(@identity_columns), month_start,
               coalesce(max(amount) FILTER (metric = 'effective_work_hour'), 0) AS hours,
               coalesce(max(amount) FILTER (metric = 'active_days'), 0) AS days
        FROM legacy_cells
        GROUP BY ALL
    )
    WHERE member_id <> ''
    GROUP BY ALL
)
SELECT *, 8 * active_days AS office_hours, sites = 0 AS from_legacy
FROM (
    SELECT * FROM pooled
    UNION ALL
    SELECT *, 0 FROM inherited ANTI JOIN pooled USING (member_id, month_start)
    WHERE effective_hours <> 0 OR active_days <> 0
)

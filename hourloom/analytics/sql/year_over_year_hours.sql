WITH old_identities AS (
    SELECT @identity, month_start, max(amount) AS hours
    FROM (SELECT @trimmed(@identity_columns), month_start, metric, amount FROM legacy_cells)
    WHERE member_id <> '' AND metric = 'effective_work_hour' AND year(month_start) = 2024
    GROUP BY ALL
),
identities AS (
    SELECT *, year(month_start) = 2024 AS is_old,
           lower(monthname(month_start)) || '_2024_effective_work_hour'
               IN (SELECT column_name FROM (DESCRIBE legacy_breakdown)) AS has_column
    FROM (
        FROM old_identities
        UNION ALL
        SELECT @identity, month_start, sum(effective_hours) FROM year_records GROUP BY ALL
    )
    WHERE hours <> 0
)
SELECT resource_type, month(month_start) AS month_no,
       if(has_column, sum(if(is_old, hours, 0)), NULL) AS hours_2024,
       sum(if(is_old, 0, hours)) AS hours_2026,
       if(has_column, count(DISTINCT member_id) FILTER (is_old), NULL) AS members_2024,
       count(DISTINCT member_id) FILTER (NOT is_old) AS members_2026,
       hours_2026 / nullif(hours_2024, 0) AS hours_ratio
FROM identities
GROUP BY resource_type, month_no, has_column

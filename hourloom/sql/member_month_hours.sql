-- Per member and month of the year, for members found in either sheet.
SELECT member_id, month_start, hours IS NULL AS silent, coalesce(hours, 0) AS effective_hours,
       coalesce(days, 0) AS present_days, 8 * present_days AS office_hours
FROM (SELECT member_id, month_start, sum(effective_hours) AS hours FROM year_records GROUP BY ALL)
FULL JOIN (
    SELECT member_id, month_start, count(*) AS days
    FROM present_dates
    WHERE year(month_start) = 2026
    GROUP BY ALL
) USING (member_id, month_start)

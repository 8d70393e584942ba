SELECT @identity, month_start,
       CASE WHEN was.effective_hours IS NULL THEN 'added'
            WHEN now.effective_hours IS NULL THEN 'removed'
            ELSE 'changed'
       END AS change_kind,
       was.effective_hours AS old_effective_hours,
       was.production_hours AS old_production_hours,
       was.other_time_tracking_hours AS old_other_time_tracking_hours,
       now.effective_hours AS new_effective_hours,
       now.production_hours AS new_production_hours,
       now.other_time_tracking_hours AS new_other_time_tracking_hours
FROM (SELECT @identity, month_start, sum(@hour_measures) FROM year_records GROUP BY ALL) AS was
FULL JOIN (FROM corrected_totals WHERE year(month_start) = 2026) AS now
     USING (@identity, month_start)
WHERE round(old_effective_hours, 6) IS DISTINCT FROM round(new_effective_hours, 6)
   OR round(old_production_hours, 6) <> round(new_production_hours, 6)
   OR round(old_other_time_tracking_hours, 6) <> round(new_other_time_tracking_hours, 6)

SELECT @trimmed(member_id) AS member_id,
       @trimmed(full_name) AS full_name,
       CASE WHEN joining_date IS NOT NULL THEN @trimmed(joining_date) END AS joining_date,
       @trimmed(resource_type) AS resource_type,
       @trimmed(resource_allocation) AS resource_allocation,
       @label(month_start) AS month_label,
       effective_work_hour AS effective_hours,
       annotation_minutes + qa_minutes AS production_hours,
       @other_minutes AS other_time_tracking_hours,
       active_days,
       active_days_office_hours AS active_hour
FROM legacy_months
WHERE effective_hours <> 0 OR production_hours <> 0 OR other_time_tracking_hours <> 0
   OR active_days <> 0 OR active_hour <> 0

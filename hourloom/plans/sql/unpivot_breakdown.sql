SELECT @trimmed(@identity_columns), month_start,
       CASE metric WHEN 'active_days_office_hours' THEN 'office_hours' ELSE metric END AS metric,
       coalesce(list_position([
           'effective_work_hour', 'final_working_hour',
           'client_billing_hours', 'total_logged_hours',
           'annotation_minutes', 'qa_minutes', 'crosscheck_minutes', 'meeting_minutes',
           'project_study_minutes', 'resource_training_minutes', 'group_support_minutes',
           'documentation_minutes', 'demo_minutes', 'break_minutes', 'server_downtime_minutes',
           'free_minutes', 'active_days', 'active_days_office_hours'
       ], metric), 19)::BIGINT AS metric_rank,
       amount
FROM legacy_cells
WHERE amount <> 0

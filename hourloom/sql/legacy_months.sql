-- One row per row of the hand-kept breakdown and month, with a column per known metric.
SELECT member_id, full_name, joining_date, resource_type, resource_allocation, month_start,
       coalesce(COLUMNS(* EXCLUDE (row_id, @identity, joining_date, month_start)), 0)
FROM (
    PIVOT legacy_cells
    ON metric IN (
        'effective_work_hour', 'final_working_hour', 'client_billing_hours', 'total_logged_hours',
        'annotation_minutes', 'qa_minutes', 'crosscheck_minutes', 'meeting_minutes',
        'project_study_minutes', 'resource_training_minutes', 'group_support_minutes',
        'documentation_minutes', 'demo_minutes', 'break_minutes', 'server_downtime_minutes',
        'free_minutes', 'active_days', 'active_days_office_hours'
    )
    USING sum(amount)
    GROUP BY row_id, @identity, joining_date, month_start
)

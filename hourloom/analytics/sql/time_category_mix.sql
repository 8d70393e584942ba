SELECT resource_type, month_start, metric,
       if(metric IN ('annotation_minutes', 'qa_minutes'), 'production', 'other') AS bucket,
       sum(amount) AS total_minutes,
       count(DISTINCT member_id) FILTER (amount > 0) AS members,
       total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY resource_type, month_start), 0)
           AS time_share
FROM (UNPIVOT year_records ON @minutes INTO NAME metric VALUE amount)
GROUP BY resource_type, month_start, metric

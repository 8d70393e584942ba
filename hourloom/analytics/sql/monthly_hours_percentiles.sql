SELECT resource_allocation, month_start, count(*) AS members, avg(hours) AS mean_hours,
       stddev_samp(hours) AS stddev_hours, quantile_cont(hours, 0.1) AS p10_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT member_id, resource_allocation, month_start, sum(effective_hours) AS hours
    FROM year_records
    GROUP BY ALL
)
GROUP BY ALL

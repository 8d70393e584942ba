SELECT resource_type, resource_allocation, month_start, count(*) AS records,
       count(DISTINCT member_id) AS members, sum(@hour_measures)
FROM year_records
GROUP BY CUBE (resource_type, resource_allocation, month_start)
HAVING records > 0

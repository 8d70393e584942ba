SELECT to_timestamp((floor(epoch(submitted_at) / 21600) - slides_back) * 21600) AS window_start,
       project_code, count(*) AS records, sum(effective_hours) AS effective_hours,
       sum(server_downtime_minutes) AS downtime_minutes
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM valid_records)
WHERE submitted_at IS NOT NULL
GROUP BY ALL

SELECT @identity, month_start, count(*) AS records, sum(@hour_measures)
FROM year_records
GROUP BY ALL

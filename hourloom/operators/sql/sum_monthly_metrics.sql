SELECT @identity, month_start, count(*) AS records, sum(@metrics) FROM year_records GROUP BY ALL

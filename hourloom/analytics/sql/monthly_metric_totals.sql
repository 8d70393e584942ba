SELECT @identity, month_start, count(*) AS records, sum(@metrics) FROM valid_records GROUP BY ALL

SELECT entry_id, @identity, month_start FROM year_records

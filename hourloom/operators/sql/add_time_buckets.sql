SELECT entry_id, member_id, month_start, @hour_measures FROM year_records

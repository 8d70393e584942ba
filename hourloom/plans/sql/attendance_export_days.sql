SELECT * FROM exported_days

-- The roster's columns that are named for a real date.
SELECT column_name,
       try_strptime(column_name, 'day_%m_%d_%Y')::DATE AS work_date,
       date_trunc('month', work_date)::DATE AS month_start
FROM (DESCRIBE attendance_raw)
WHERE regexp_full_match(column_name, 'day_\d\d?_\d\d?_\d{4}') AND work_date IS NOT NULL

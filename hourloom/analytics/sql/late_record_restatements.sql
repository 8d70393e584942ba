WITH submitted AS (
    SELECT *, make_timestamp(epoch_us(submitted_at)) AS sent,
           date_trunc('month', sent) + INTERVAL 14 DAY AS run_that_month
    FROM year_records
),
entered AS (
    SELECT *, greatest(
               month_start + INTERVAL 1 MONTH + INTERVAL 14 DAY,
               if(run_that_month > sent, run_that_month, run_that_month + INTERVAL 1 MONTH)
           )::DATE AS run_date
    FROM submitted
)
SELECT month_start, run_date, count(*) AS new_records, count(DISTINCT member_id) AS members,
       sum(effective_hours) AS new_hours,
       sum(new_hours) OVER (PARTITION BY month_start ORDER BY run_date) AS published_hours
FROM entered
GROUP BY month_start, run_date

WITH dated AS (FROM valid_records WHERE work_date IS NOT NULL AND project_code <> ''),
down AS (
    SELECT project_code, work_date,
           work_date - (row_number() OVER (PARTITION BY project_code ORDER BY work_date))::INT
               AS run
    FROM (
        SELECT project_code, work_date, count(DISTINCT member_id) AS working,
               count(DISTINCT member_id) FILTER (server_downtime_minutes > 0) AS hit
        FROM dated
        GROUP BY ALL
    )
    WHERE hit >= 2 AND hit >= working / 2
)
SELECT project_code, min(work_date) AS first_date, max(work_date) AS last_date,
       count(DISTINCT member_id) AS members_hit, sum(server_downtime_minutes) / 60 AS lost_hours
FROM dated JOIN down USING (project_code, work_date)
WHERE server_downtime_minutes > 0
GROUP BY project_code, run

WITH staffing AS (
    SELECT *, count(*) OVER (PARTITION BY project_code) AS size
    FROM (SELECT DISTINCT project_code, member_id, month_start FROM year_records)
    WHERE project_code <> ''
)
SELECT a.project_code AS project_a, b.project_code AS project_b,
       count(*) AS shared_member_months, count(DISTINCT member_id) AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM staffing AS a JOIN staffing AS b USING (member_id, month_start)
WHERE a.project_code < b.project_code
GROUP BY project_a, project_b, a.size, b.size

SELECT *,
       rank() OVER (peers ORDER BY effective_hours DESC) AS hours_rank,
       count(*) OVER peers AS group_members
FROM (
    SELECT month_start, resource_type, member_id, round(sum(effective_hours), 6) AS effective_hours
    FROM year_records
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY month_start, resource_type)
QUALIFY hours_rank <= 10

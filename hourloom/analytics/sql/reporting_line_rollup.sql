WITH RECURSIVE lines AS (
    SELECT DISTINCT member_id, lead_id
    FROM roster_entries
    WHERE member_id <> '' AND lead_id <> '' AND member_id <> lead_id
),
walks AS (
    SELECT member_id, lead_id, [member_id, lead_id] AS visited FROM lines
    UNION ALL
    SELECT walks.member_id, lines.lead_id, list_append(visited, lines.lead_id)
    FROM walks JOIN lines ON walks.lead_id = lines.member_id
    WHERE NOT list_contains(visited, lines.lead_id)
)
SELECT lead_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports,
       max(steps) AS levels, coalesce(sum(hours), 0) AS effective_hours
FROM (SELECT member_id, lead_id, min(len(visited)) - 1 AS steps FROM walks GROUP BY ALL)
LEFT JOIN (
    SELECT member_id, sum(effective_hours) AS hours FROM year_records GROUP BY ALL
) USING (member_id)
GROUP BY lead_id

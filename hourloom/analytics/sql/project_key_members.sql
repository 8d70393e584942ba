SELECT project_code, quarter_start, count(*) AS members, sum(hours) AS effective_hours,
       first(member_id ORDER BY round(hours, 6) DESC, member_id) AS key_member,
       max(hours) / sum(hours) AS key_member_share,
       sum(hours) * sum(hours) / sum(hours * hours) AS equivalent_members
FROM (
    SELECT project_code, date_trunc('quarter', month_start)::DATE AS quarter_start, member_id,
           sum(effective_hours) AS hours
    FROM valid_records
    WHERE project_code <> '' AND effective_hours > 0
    GROUP BY ALL
)
GROUP BY ALL

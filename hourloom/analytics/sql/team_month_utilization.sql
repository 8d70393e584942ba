SELECT coalesce(first_team, '') AS team, month_start, count(*) AS members,
       count(*) FILTER (silent) AS silent_members, sum(effective_hours) AS effective_hours,
       sum(office_hours)::BIGINT AS office_hours,
       sum(effective_hours) / nullif(sum(office_hours), 0) AS utilization
FROM member_month_hours LEFT JOIN member_teams USING (member_id)
GROUP BY ALL

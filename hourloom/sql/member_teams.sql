SELECT member_id, min(nullif(team, '')) AS first_team FROM roster_entries GROUP BY member_id

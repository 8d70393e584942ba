SELECT member_id, min(joined_on) AS joined_on
FROM roster_entries
WHERE member_id <> '' AND joined_on IS NOT NULL
GROUP BY member_id

WITH RECURSIVE named AS (
    SELECT member_id, full_name FROM typed_rows WHERE member_id <> ''
    UNION
    SELECT member_id, full_name FROM roster_entries WHERE member_id <> ''
),
keyed AS (
    SELECT member_id, 'id' AS kind, lower(regexp_replace(member_id, '[^A-Za-z0-9]', '', 'g')) AS key
    FROM named
    UNION
    SELECT member_id, 'name', @folded(full_name) FROM named
),
links AS (
    SELECT DISTINCT a.member_id, b.member_id AS other
    FROM keyed AS a JOIN keyed AS b USING (kind, key)
    WHERE key <> ''
),
reached(origin, member_id) AS (
    SELECT member_id, member_id
    FROM named ANTI JOIN (FROM links WHERE other < member_id) USING (member_id)
    UNION
    SELECT origin, other FROM reached JOIN links USING (member_id) WHERE other > origin
)
SELECT member_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY member_id

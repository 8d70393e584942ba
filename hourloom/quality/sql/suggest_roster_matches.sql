WITH strangers AS (
    SELECT DISTINCT member_id AS report_id, @folded(full_name) AS a
    FROM valid_records ANTI JOIN roster_entries USING (member_id)
    WHERE full_name <> ''
),
listed AS (
    SELECT DISTINCT member_id AS roster_id, @folded(full_name) AS b
    FROM roster_entries
    WHERE member_id <> '' AND full_name <> ''
)
SELECT report_id, roster_id, min(if(a = b, 0, 1))::BIGINT AS distance,
       count(*) OVER (PARTITION BY report_id) AS candidates
-- DuckDB's levenshtein counts bytes, of which a code point has up to four.
FROM (FROM strangers JOIN listed ON levenshtein(a, b) <= 4)
WHERE list_bool_or([
    a[:i - 1] = b[:i - 1] AND (a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:])
    FOR i IN range(1, length(a) + 2)
])
GROUP BY report_id, roster_id

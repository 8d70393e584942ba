WITH members AS (
    SELECT member_id, coalesce(COLUMNS(* EXCLUDE (member_id)), 0)
    FROM (
        SELECT member_id, count(DISTINCT (@identity)) AS identities,
               sum(effective_hours) AS effective_hours
        FROM year_records
        GROUP BY member_id
    )
    FULL JOIN (
        SELECT member_id, count(DISTINCT row_id) AS roster_rows,
               count(*) FILTER (present) AS active_days
        FROM grid_cells
        WHERE member_id <> ''
        GROUP BY member_id
    ) USING (member_id)
)
SELECT member_id,
       CASE WHEN identities = 0 THEN 'roster_only'
            WHEN roster_rows = 0 THEN 'report_only'
            WHEN identities = 1 AND roster_rows = 1 THEN 'matched'
            ELSE 'multiplied'
       END AS status,
       identities, roster_rows, effective_hours, active_days,
       effective_hours * greatest(roster_rows, 1) AS summary_hours,
       active_days * identities AS summary_days
FROM members

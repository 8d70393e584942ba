-- One row per row of the hand-kept breakdown and month column.
SELECT * EXCLUDE (header, cell, parts),
       try_strptime(parts.month, '%B_%Y')::DATE AS month_start,
       parts.metric AS metric,
       coalesce(@number(cell), 0) AS amount
FROM (
    SELECT *, regexp_extract(regexp_replace(lower(header), '[ -]+', '_', 'g'),
                             '^([a-z]+_\d{4})_(.+)$', ['month', 'metric']) AS parts
    FROM (SELECT row_number() OVER () AS row_id, * FROM legacy_breakdown)
         UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('\d{4}')))
)
WHERE month_start IS NOT NULL

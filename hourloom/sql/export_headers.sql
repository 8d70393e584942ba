-- Every export with its header, whether it is current, and what is wrong with the header.
WITH headed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY workbook_id, kind ORDER BY exported_at DESC, export_id DESC
           ) = 1 AS is_current,
           CASE kind WHEN 'attendance' THEN ['member_id', 'joining_date']
                     ELSE @report_columns END AS required,
           coalesce(header, []) AS names
    FROM sheet_exports
    LEFT JOIN (
        SELECT export_id, min(row_no) AS header_no, arg_min(cells, row_no) AS header,
               count(*) - 1 AS row_count
        FROM sheet_rows
        GROUP BY export_id
    ) USING (export_id)
),
read AS (
    SELECT *,
           [name FOR name IN required IF NOT list_contains(names, name)] AS missing,
           [CASE WHEN regexp_full_match(name, '\d\d?/\d\d?/\d{4}') AND name NOT LIKE '%0000'
                 THEN try_strptime(name, '%m/%d/%Y')::DATE END
            FOR name IN [@trimmed(cell) FOR cell IN names]] AS dates
    FROM headed
),
checked AS (
    SELECT *,
           [names[i] FOR i IN range(1, len(names) + 1)
            IF list_contains(required, names[i]) OR (kind = 'attendance' AND dates[i] IS NOT NULL)
           ] AS used
    FROM read
)
SELECT *,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(used) > list_unique(used) THEN 'repeated_header'
            WHEN kind = 'attendance' AND list_count(dates) = 0 THEN 'no_day_columns'
       END AS fault
FROM checked

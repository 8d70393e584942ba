SELECT count(*) AS report_rows,
       count(*) FILTER (NOT keyed) AS blank_key_rows,
       count(*) FILTER (keyed AND month_start IS NULL) AS bad_month_rows,
       count(*) FILTER (keyed AND year(month_start) <> 2026) AS other_year_rows,
       count(*) FILTER (keyed AND year(month_start) = 2026) AS kept_rows,
       (SELECT count(DISTINCT (@identity, month_start)) FROM year_records) AS identity_months,
       (SELECT count(DISTINCT (@identity)) FROM year_records) AS identities,
       (SELECT count(*) FROM roster_entries) AS roster_rows,
       (SELECT count(*) FROM roster_entries WHERE member_id <> '') AS activity_rows,
       (SELECT count(*)
        FROM (SELECT DISTINCT @identity FROM year_records)
        LEFT JOIN roster_entries USING (member_id)) AS breakdown_rows,
       (SELECT count(*) FROM published_summary) AS summary_rows
FROM (SELECT month_start, member_id <> '' AND month_text <> '' AS keyed FROM typed_rows)

SELECT joining_text, joining_date AS normalized,
       CASE WHEN joining_text = '' THEN 'blank' WHEN joined_on IS NULL THEN 'text' ELSE 'date' END
           AS status,
       joined_on IS NOT NULL
           AND regexp_full_match(joining_text, '\d\d?[/-]\d\d?[/-]\d{4}')
           AND day(joined_on) <= 12 AND day(joined_on) <> month(joined_on) AS ambiguous,
       count(*) AS roster_rows
FROM roster_entries
GROUP BY ALL

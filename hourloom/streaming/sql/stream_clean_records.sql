SELECT CASE WHEN member_id = '' THEN 'blank_member_id'
            WHEN month_text = '' THEN 'blank_month'
            WHEN month_start IS NULL THEN 'invalid_month'
            ELSE 'clean'
       END AS outcome,
       month_start, count(*) AS records, sum(effective_hours) AS effective_hours
FROM typed_rows
GROUP BY ALL

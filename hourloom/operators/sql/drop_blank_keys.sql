SELECT entry_id, month_text AS report_month, @identity
FROM typed_rows
WHERE member_id <> '' AND month_text <> ''

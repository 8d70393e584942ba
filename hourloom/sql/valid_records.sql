SELECT * FROM typed_rows WHERE member_id <> '' AND month_start IS NOT NULL

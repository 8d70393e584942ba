SELECT *
FROM report_changes
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1

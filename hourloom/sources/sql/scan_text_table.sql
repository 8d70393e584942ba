SELECT coalesce(COLUMNS(*), '') FROM attendance_raw

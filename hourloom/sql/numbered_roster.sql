SELECT row_number() OVER () AS row_id, * FROM attendance_raw

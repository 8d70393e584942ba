SELECT DISTINCT member_id, work_date, month_start FROM grid_cells WHERE present AND member_id <> ''

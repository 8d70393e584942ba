SELECT * FROM corrected_totals

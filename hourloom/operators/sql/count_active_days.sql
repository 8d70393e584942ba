SELECT typed.member_id, month_start, active_days
FROM numbered_roster AS typed JOIN roster_months USING (row_id)

SELECT typed.member_id, month_start, active_days, 8 * active_days AS office_hours
FROM numbered_roster AS typed JOIN roster_months USING (row_id)

SELECT typed.member_id, entry.joining_date
FROM numbered_roster AS typed JOIN roster_entries AS entry USING (row_id)

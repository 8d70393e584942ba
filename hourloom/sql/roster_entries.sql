-- Every roster row with its text trimmed and its joining date read.
SELECT *, @date(joining_text) AS joined_on,
       coalesce(joined_on::VARCHAR, joining_text) AS joining_date
FROM (
    SELECT row_id, @trimmed(member_id) AS member_id, @trimmed(full_name) AS full_name,
           @trimmed(team) AS team, @trimmed(lead_id) AS lead_id,
           @trimmed(joining_date) AS joining_text
    FROM numbered_roster
)

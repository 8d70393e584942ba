SELECT entry_id, change_id, changed_at, op = 'delete' AS deleted,
       if(deleted, NULL, COLUMNS(* EXCLUDE (entry_id, change_id, changed_at, op)))
FROM winning_changes

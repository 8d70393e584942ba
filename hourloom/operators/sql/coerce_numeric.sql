SELECT entry_id, @metrics FROM typed_rows

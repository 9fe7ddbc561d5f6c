SELECT * FROM @zones@ z

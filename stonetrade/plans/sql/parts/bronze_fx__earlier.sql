SELECT * FROM bronze_fx WHERE batch_id < (SELECT max(batch_id) FROM bronze_fx)

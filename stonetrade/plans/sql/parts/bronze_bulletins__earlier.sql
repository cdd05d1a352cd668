SELECT * FROM bronze_bulletins WHERE batch_id < (SELECT max(batch_id) FROM bronze_bulletins)

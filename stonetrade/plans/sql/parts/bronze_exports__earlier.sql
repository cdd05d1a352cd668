SELECT * FROM bronze_exports WHERE batch_id < (SELECT max(batch_id) FROM bronze_exports)

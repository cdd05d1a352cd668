SELECT * FROM bronze_production WHERE batch_id < (SELECT max(batch_id) FROM bronze_production)

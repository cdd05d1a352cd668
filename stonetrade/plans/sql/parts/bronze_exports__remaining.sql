SELECT * FROM bronze_exports WHERE batch_id IN (SELECT batch_id FROM bronze_batch_quality WHERE copy_of IS NULL)

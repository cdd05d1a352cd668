SELECT * FROM bronze_fx__earlier

SELECT * FROM bronze_bulletins__earlier

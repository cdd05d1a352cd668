SELECT * FROM ingest_trade

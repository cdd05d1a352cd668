SELECT * EXCLUDE (outcome), 'trade' AS source FROM trade_records WHERE outcome = 'CHOSEN'

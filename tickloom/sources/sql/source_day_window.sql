SELECT * FROM stock_data WHERE trade_date = (SELECT max(trade_date) FROM stock_data)

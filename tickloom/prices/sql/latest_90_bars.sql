SELECT symbol, trade_date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS recency,
       open_price, high_price, low_price, close_price, volume
FROM stock_data
QUALIFY recency <= 90

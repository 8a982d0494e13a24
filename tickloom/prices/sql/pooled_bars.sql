SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       'stock_data' AS source_table, 1 AS preference
FROM stock_data
UNION ALL
SELECT symbol, CAST(trade_ts AS DATE), CAST(open_price AS DOUBLE), CAST(high_price AS DOUBLE),
       CAST(low_price AS DOUBLE), CAST(close_price AS DOUBLE), volume, 'price_history', 2
FROM price_history
UNION ALL
SELECT regexp_replace(symbol, '\[0\]$', ''), trade_date, open_price, high_price, low_price, close_price, volume,
       'stock_price', 3
FROM stock_price

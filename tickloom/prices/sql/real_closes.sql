-- The finite, positive closes, numbered per symbol, with their returns.
SELECT symbol, trade_date, close_price, row_number() OVER by_date AS n,
       close_price / lag(close_price) OVER by_date - 1 AS daily_return
FROM stock_data
WHERE isfinite(close_price) AND close_price > 0
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)

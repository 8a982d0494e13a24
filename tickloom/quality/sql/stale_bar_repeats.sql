WITH bars AS (
    SELECT * REPLACE (regexp_replace(symbol, '\[0\]$', '') AS symbol)
    FROM stock_price
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
      AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
),
numbered AS (SELECT DISTINCT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no FROM bars)
SELECT DISTINCT symbol, later.trade_date, earlier.trade_date AS previous_date
FROM numbered AS later JOIN numbered AS earlier USING (symbol, open_price, high_price, low_price, close_price, volume)
WHERE later.day_no = earlier.day_no + 1 AND volume > 0

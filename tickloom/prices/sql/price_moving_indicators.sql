-- uses: real_closes
SELECT symbol, trade_date, daily_return,
       CASE WHEN n >= 7 THEN avg(close_price) OVER (by_date ROWS 6 PRECEDING) END AS average_7,
       CASE WHEN n >= 90 THEN avg(close_price) OVER (by_date ROWS 89 PRECEDING) END AS average_90,
       CASE WHEN n >= 31 THEN stddev_samp(daily_return) OVER (by_date ROWS 29 PRECEDING) END AS volatility_30
FROM real_closes
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)

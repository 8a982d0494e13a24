-- uses: real_closes
SELECT symbol, count(*) AS points, max(trade_date) AS last_date, arg_max(close_price, n) AS last_close,
       (arg_max(close_price, n) - arg_min(close_price, n)) / (count(*) - 1) AS drift, stddev_samp(change) AS sigma
FROM (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY n) AS change FROM real_closes)
GROUP BY symbol
HAVING count(*) >= 3

SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_date) AS close_price, CAST(sum(volume) FILTER (volume >= 0) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS bar_count
FROM stock_data
WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
  AND least(open_price, high_price, low_price, close_price) > 0
GROUP BY symbol, week_start

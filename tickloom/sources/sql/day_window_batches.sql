-- uses: dated_downloads
WITH packed AS (
    SELECT symbol, trade_date, list(open_price) AS opens, list(high_price) AS highs, list(low_price) AS lows,
           list(close_price) AS closes, list(volume) AS volumes
    FROM stock_data
    GROUP BY symbol, trade_date
)
SELECT symbol, trade_date AS run_date, strftime(trade_date + 1, '%Y-%m-%d') AS end_date,
       coalesce(opens, []) AS opens, coalesce(highs, []) AS highs, coalesce(lows, []) AS lows,
       coalesce(closes, []) AS closes, coalesce(volumes, []) AS volumes
FROM (SELECT DISTINCT symbol, trade_date FROM dated_downloads) LEFT JOIN packed USING (symbol, trade_date)

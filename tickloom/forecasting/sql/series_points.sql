-- The points of the series without a repeated timestamp, each with the baseline as fitted up to it.
WITH numbered AS (
    SELECT symbol, trade_ts, CAST(close_price AS DOUBLE) AS y, row_number() OVER in_time AS m,
           count(*) OVER (PARTITION BY symbol) AS n,
           bool_or(isodow(trade_ts) > 5) OVER (PARTITION BY symbol) AS has_weekends,
           y - lag(y) OVER in_time AS change, first_value(y) OVER in_time AS y1
    FROM price_history
    WHERE symbol IN (SELECT symbol FROM price_history GROUP BY symbol HAVING count(*) = count(DISTINCT trade_ts))
    WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_ts)
)
SELECT *, (y - y1) / nullif(m - 1, 0) AS drift, stddev_samp(change) OVER (PARTITION BY symbol ORDER BY m) AS sigma
FROM numbered

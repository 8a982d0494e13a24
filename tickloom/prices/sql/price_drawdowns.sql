-- uses: real_closes
WITH peaks AS (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM real_closes),
troughs AS (
    SELECT symbol, peak, 1 - close_price / peak AS max_drawdown,
           CASE WHEN max_drawdown > 0 THEN trade_date END AS trough_date
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, trade_date) = 1
)
SELECT symbol, max_drawdown, min(trade_date) FILTER (max_drawdown > 0 AND close_price = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close_price >= peak) AS recovery_date
FROM troughs JOIN real_closes USING (symbol)
GROUP BY symbol, max_drawdown, trough_date

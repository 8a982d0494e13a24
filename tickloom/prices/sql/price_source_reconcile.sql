-- uses: pooled_bars
SELECT symbol, trade_date, CAST(count(DISTINCT source_table) AS INTEGER) AS table_count,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM pooled_bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
GROUP BY symbol, trade_date
HAVING table_count >= 2 AND max_close > 1.000001 * min_close

-- uses: pooled_bars
SELECT * EXCLUDE (preference)
FROM pooled_bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume >= 0
  AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
  AND least(open_price, high_price, low_price, close_price) > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY preference, volume DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC
) = 1

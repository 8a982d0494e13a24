-- uses: real_closes
WITH RECURSIVE smoothed AS (
    SELECT symbol, trade_date, n, close_price, close_price AS ema_12, close_price AS ema_26,
           CAST(NULL AS DOUBLE) AS gain, CAST(NULL AS DOUBLE) AS loss
    FROM real_closes
    WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.trade_date, c.n, c.close_price,
           ema_12 + 2 / 13 * (c.close_price - ema_12), ema_26 + 2 / 27 * (c.close_price - ema_26),
           coalesce(gain + (greatest(c.close_price - s.close_price, 0) - gain) / 14,
               greatest(c.close_price - s.close_price, 0)),
           coalesce(loss + (greatest(s.close_price - c.close_price, 0) - loss) / 14,
               greatest(s.close_price - c.close_price, 0))
    FROM smoothed AS s JOIN real_closes AS c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, trade_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM smoothed

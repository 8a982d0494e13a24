-- uses: missing_bars, price_backfill
WITH work AS (
    SELECT *, EXISTS (
               FROM stock_price AS s WHERE s.trade_date = m.trade_date AND s.symbol IN (m.symbol, m.symbol || '[0]')
           ) AS is_present
    FROM missing_bars AS m
)
SELECT w.symbol, w.trade_date,
       CASE WHEN is_present THEN 'present' WHEN response_id IS NULL THEN 'unavailable' ELSE 'filled' END AS outcome,
       open_price, close_price, high_price, low_price, volume, response_id
FROM work AS w LEFT JOIN price_backfill AS b ON b.symbol = w.symbol AND b.trade_date = w.trade_date AND NOT is_present

WITH finite AS (
    SELECT symbol, trade_date, volume,
           CASE WHEN isfinite(open_price) THEN open_price END AS o,
           CASE WHEN isfinite(high_price) THEN high_price END AS h,
           CASE WHEN isfinite(low_price) THEN low_price END AS l,
           CASE WHEN isfinite(close_price) THEN close_price END AS c
    FROM stock_data
)
SELECT symbol, trade_date, 'missing' AS rule_name
FROM finite WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR volume IS NULL
UNION ALL SELECT symbol, trade_date, 'not_positive' FROM finite WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM finite WHERE volume < 0
UNION ALL SELECT symbol, trade_date, 'high_below_low' FROM finite WHERE h < l
UNION ALL SELECT symbol, trade_date, 'outside_range' FROM finite WHERE o > h OR c > h OR o < l OR c < l

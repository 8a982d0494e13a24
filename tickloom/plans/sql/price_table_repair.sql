SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS merged_rows
FROM (SELECT * REPLACE (regexp_replace(symbol, '\[0\]$', '') AS symbol) FROM stock_price)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY volume DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST
) = 1

-- uses: dated_downloads
WITH extracted AS (
    SELECT trade_date, open_price, close_price, high_price, low_price, volume, symbol
    FROM stock_data SEMI JOIN dated_downloads USING (symbol, trade_date)
    WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
      AND volume IS NOT NULL
)
SELECT * FROM extracted
UNION ALL BY NAME SELECT * FROM stock_price ANTI JOIN extracted USING (trade_date)

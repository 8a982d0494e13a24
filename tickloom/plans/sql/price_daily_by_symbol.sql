-- uses: complete_downloads
WITH batch AS (
    SELECT trade_date, open_price, close_price, high_price, low_price, volume, symbol
    FROM complete_downloads
    QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY downloaded_at DESC, download_id DESC) = 1
)
SELECT * FROM batch UNION ALL BY NAME SELECT * FROM stock_price ANTI JOIN batch USING (trade_date, symbol)

-- uses: complete_downloads
WITH bars AS (
    SELECT * FROM complete_downloads
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY downloaded_at DESC, download_id DESC) = 1
)
SELECT symbol, trade_date, close_price, volume,
       lag(trade_date) OVER by_date AS previous_date, lag(close_price) OVER by_date AS previous_close
FROM bars
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lead(trade_date) OVER by_date IS NULL

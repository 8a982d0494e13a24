-- uses: dated_downloads
SELECT *
FROM dated_downloads
WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
  AND volume IS NOT NULL

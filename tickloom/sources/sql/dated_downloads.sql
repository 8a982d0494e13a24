-- The downloads whose run has a real date, with the first element of each list.
SELECT download_id, symbol, logical_ts, downloaded_at, TRY_CAST(logical_ts[1:10] AS DATE) AS trade_date,
       bars.opens[1] AS open_price, bars.highs[1] AS high_price, bars.lows[1] AS low_price,
       bars.closes[1] AS close_price, bars.volumes[1] AS volume
FROM bar_downloads
WHERE regexp_matches(logical_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND logical_ts >= '0001' AND trade_date IS NOT NULL

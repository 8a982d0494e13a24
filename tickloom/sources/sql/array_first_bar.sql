-- uses: dated_downloads, complete_downloads
SELECT download_id, symbol, logical_ts, downloaded_at, trade_date,
       bars.opens[1] AS open_price, bars.highs[1] AS high_price, bars.lows[1] AS low_price,
       bars.closes[1] AS close_price, bars.volumes[1] AS volume,
       CASE WHEN trade_date IS NULL THEN 'bad_run_date'
            WHEN coalesce(open_price, high_price, low_price, close_price, volume) IS NULL THEN 'no_bar'
            WHEN download_id NOT IN (SELECT download_id FROM complete_downloads) THEN 'bad_measure' END AS fault
FROM bar_downloads LEFT JOIN (SELECT download_id, trade_date FROM dated_downloads) USING (download_id)

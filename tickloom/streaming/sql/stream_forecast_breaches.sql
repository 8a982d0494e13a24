-- uses: complete_downloads, forecast_drift_baseline
SELECT download_id, d.symbol, trade_date, close_price, lower_bound, upper_bound
FROM complete_downloads AS d
JOIN forecast_drift_baseline AS f ON d.symbol = f.symbol AND trade_date = CAST(forecast_ts AS DATE)
WHERE close_price < lower_bound OR close_price > upper_bound

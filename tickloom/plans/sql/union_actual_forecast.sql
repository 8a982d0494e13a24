-- uses: forecast_drift_baseline
SELECT symbol, trade_ts, close_price AS actual FROM price_history
UNION ALL BY NAME
SELECT replace(symbol, '"', '') AS symbol, forecast_ts AS trade_ts, forecast, lower_bound, upper_bound
FROM forecast_drift_baseline

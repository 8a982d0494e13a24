-- uses: forecast_drift_baseline, real_closes
SELECT f.symbol, step_no, CAST(forecast_ts AS DATE) AS trade_date, forecast, close_price AS actual,
       CASE WHEN close_price IS NULL THEN 'pending'
            WHEN close_price < lower_bound THEN 'below'
            WHEN close_price > upper_bound THEN 'above'
            ELSE 'inside' END AS verdict
FROM forecast_drift_baseline AS f
LEFT JOIN real_closes AS c ON c.symbol = f.symbol AND c.trade_date = CAST(forecast_ts AS DATE)

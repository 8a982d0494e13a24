-- uses: baseline_steps
SELECT symbol, step_no,
       list_filter(generate_series(trade_ts + INTERVAL 1 DAY, trade_ts + INTERVAL 14 DAY, INTERVAL 1 DAY),
                   lambda d: has_weekends OR isodow(d) <= 5)[step_no] AS forecast_ts,
       forecast, forecast - margin AS lower_bound, forecast + margin AS upper_bound
FROM baseline_steps
WHERE m = n

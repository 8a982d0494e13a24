-- uses: series_points, baseline_steps
SELECT f.symbol, avg(abs(a.y - forecast)) AS mae, sqrt(avg((a.y - forecast) ** 2)) AS rmse,
       avg(abs(a.y - forecast) / nullif(abs(a.y), 0)) AS mape,
       avg(coalesce(2 * abs(a.y - forecast) / nullif(abs(a.y) + abs(forecast), 0), 0)) AS smape,
       avg(CAST(a.y BETWEEN forecast - margin AND forecast + margin AS DOUBLE)) AS coverage
FROM baseline_steps AS f JOIN series_points AS a ON a.symbol = f.symbol AND a.m = f.m + step_no
WHERE f.m = f.n - 7
GROUP BY f.symbol

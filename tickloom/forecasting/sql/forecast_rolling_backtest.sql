-- uses: series_points, baseline_steps
SELECT f.symbol, step_no, count(*) AS trials, avg(abs(a.y - forecast)) AS mae, avg(abs(a.y - f.y)) AS naive_mae,
       avg(CAST(a.y BETWEEN forecast - margin AND forecast + margin AS DOUBLE)) AS coverage
FROM baseline_steps AS f JOIN series_points AS a ON a.symbol = f.symbol AND a.m = f.m + step_no
WHERE f.m >= 30
GROUP BY f.symbol, step_no

-- uses: series_points
WITH forecasts AS (
    SELECT symbol, m, n, 1 AS listed, 'last' AS method_name, y AS forecast FROM series_points
    UNION ALL SELECT symbol, m, n, 2, 'drift', y + drift FROM series_points
    UNION ALL SELECT symbol, m, n, 3, 'mean_7', avg(y) OVER (PARTITION BY symbol ORDER BY m ROWS 6 PRECEDING)
        FROM series_points
),
scores AS (
    SELECT f.symbol, listed, method_name, avg(abs(a.y - forecast)) AS mae, arg_max(forecast, f.m) AS next_forecast
    FROM forecasts AS f LEFT JOIN series_points AS a ON a.symbol = f.symbol AND a.m = f.m + 1
    WHERE f.n >= 10 AND f.m >= 7
    GROUP BY f.symbol, listed, method_name
)
SELECT symbol, method_name, mae, next_forecast
FROM (SELECT * FROM scores QUALIFY mae <= min(mae) OVER (PARTITION BY symbol) + 1e-9)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY listed) = 1

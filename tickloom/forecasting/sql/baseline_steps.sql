-- uses: series_points
-- The seven forecasts made at every point.
SELECT *, y + step_no * drift AS forecast, 1.959963984540054 * sigma * sqrt(step_no * (1 + step_no / (m - 1))) AS margin
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS step_no FROM series_points WHERE m >= 3)

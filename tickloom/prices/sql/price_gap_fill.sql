-- uses: real_closes
WITH days AS (
    SELECT symbol, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date
    FROM real_closes
    GROUP BY symbol
)
SELECT d.symbol, d.trade_date, close_price, c.trade_date AS source_date, c.trade_date < d.trade_date AS carried
FROM days AS d ASOF JOIN real_closes AS c ON d.symbol = c.symbol AND d.trade_date >= c.trade_date
WHERE isodow(d.trade_date) <= 5

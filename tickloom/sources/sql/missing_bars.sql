-- uses: dated_downloads, complete_downloads
-- The bars that the daily runs owe: due on an open date, and not delivered.
SELECT symbol, trade_date
FROM (
    SELECT symbol, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date
    FROM dated_downloads
    GROUP BY symbol
) AS due ANTI JOIN complete_downloads USING (symbol, trade_date)
WHERE isodow(trade_date) < 6 AND trade_date NOT IN (
    SELECT trade_date
    FROM dated_downloads
    GROUP BY trade_date
    HAVING 2 * count(coalesce(open_price, high_price, low_price, close_price, volume)) < count(*)
)

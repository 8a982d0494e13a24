-- uses: agg_load_count, price_upsert, price_full_refresh
WITH listed AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL),
bars AS (
    SELECT symbol, count(*) AS n, max(trade_date) AS last_date, arg_max_null(close_price, trade_date) AS last_close
    FROM (
        SELECT * FROM price_upsert SEMI JOIN listed USING (symbol)
        UNION ALL BY NAME SELECT * FROM stock_data ANTI JOIN listed USING (symbol)
    )
    GROUP BY symbol
),
history AS (SELECT symbol, count(*) AS n FROM price_full_refresh GROUP BY symbol),
loads AS (SELECT * FROM agg_load_count SEMI JOIN listed USING (symbol))
SELECT symbol, symbol IN (SELECT symbol FROM listed) AS chosen, coalesce(refused, 0) AS refused_loads,
       coalesce(submitted_rows, 0) AS submitted_rows, coalesce(bars.n, 0) AS stock_data_rows,
       coalesce(history.n, 0) AS price_history_rows, last_date, last_close
FROM (SELECT symbol FROM listed UNION SELECT symbol FROM stock_data UNION SELECT symbol FROM price_history) AS known
LEFT JOIN loads USING (symbol) LEFT JOIN bars USING (symbol) LEFT JOIN history USING (symbol)

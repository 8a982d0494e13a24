-- uses: response_documents
WITH calls AS (
    SELECT *, count(*) FILTER (fault IS NULL)
              OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS usable_from_here
    FROM response_documents
),
fetches AS (
    SELECT symbol, max(fetched_at) FILTER (fault IS NULL) AS last_usable_at,
           count(*) FILTER (usable_from_here = 0) AS failures
    FROM calls
    GROUP BY symbol
)
SELECT symbol, last_stored, CAST((SELECT max(trade_date) FROM stock_data) - last_stored AS INTEGER) AS days_behind,
       last_usable_at, coalesce(failures, 0) AS failures_since
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
LEFT JOIN (SELECT symbol, max(trade_date) AS last_stored FROM stock_data GROUP BY symbol) USING (symbol)
LEFT JOIN fetches USING (symbol)

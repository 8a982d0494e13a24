-- uses: response_documents, response_entries
-- Each watchlist symbol with its latest response, and the reason if it fails.
WITH latest AS (
    SELECT * FROM response_documents
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
),
kept AS (
    SELECT response_id, bool_and(well_formed) AS all_well_formed, bool_and(in_range) AS all_in_range
    FROM response_entries
    WHERE from_end <= 90
    GROUP BY response_id
)
SELECT symbol,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN fault IS NOT NULL THEN fault
            WHEN length(symbol) > 10 THEN 'long_symbol'
            WHEN NOT all_well_formed THEN 'bad_entry'
            WHEN NOT all_in_range THEN 'price_overflow' END AS reason,
       response_id
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
LEFT JOIN latest USING (symbol)
LEFT JOIN kept USING (response_id)

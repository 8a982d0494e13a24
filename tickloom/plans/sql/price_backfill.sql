-- uses: response_entries
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, response_id,
       count(*) OVER (PARTITION BY symbol, trade_date) AS sightings
FROM response_entries
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, response_id DESC) = 1

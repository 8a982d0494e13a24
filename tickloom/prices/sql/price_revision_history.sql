-- uses: response_entries
WITH changed AS (
    SELECT *
    FROM response_entries
    WHERE well_formed
    QUALIFY (open_price, high_price, low_price, close_price, volume) IS DISTINCT FROM
        lag((open_price, high_price, low_price, close_price, volume))
        OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at, response_id)
)
SELECT symbol, trade_date, CAST(row_number() OVER bar AS INTEGER) AS version_no,
       open_price, high_price, low_price, close_price, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM changed
WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, response_id)

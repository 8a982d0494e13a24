-- uses: response_entries
WITH taken AS (
    SELECT response_id, CAST(fetched_at AS DATE) AS run_date
    FROM series_responses SEMI JOIN watchlist USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
runs AS (
    SELECT run_date, count(entry_no) AS batch_rows,
           count(*) FILTER (NOT well_formed OR NOT in_range OR length(symbol) > 10) AS bad_rows
    FROM taken LEFT JOIN (SELECT * FROM response_entries WHERE from_end <= 90) USING (response_id)
    GROUP BY run_date
)
SELECT run_date, batch_rows, bad_rows, bad_rows = 0 AS published,
       coalesce((SELECT arg_max(p.batch_rows, p.run_date) FROM runs
           AS p WHERE p.bad_rows = 0 AND p.run_date <= r.run_date),
                (SELECT count(*) FROM price_history)) AS table_rows
FROM runs AS r

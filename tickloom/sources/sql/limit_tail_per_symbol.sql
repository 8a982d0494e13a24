-- uses: response_entries
SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY from_end DESC) AS INTEGER) AS entry_no,
       symbol, date_text, trade_date, open_exact AS open_price, high_exact AS high_price, low_exact AS low_price,
       close_exact AS close_price, volume, well_formed
FROM response_entries
WHERE from_end <= 90

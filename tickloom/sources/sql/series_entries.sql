-- uses: response_entries
SELECT response_id, entry_no, symbol, date_text, trade_date,
       open_price, high_price, low_price, close_price, volume, well_formed
FROM response_entries

-- uses: response_entries, response_load_audit
-- Each bar as the latest accepted response gives it.
SELECT e.symbol, trade_date, open_price, high_price, low_price, close_price, volume, response_id
FROM response_entries AS e JOIN response_load_audit USING (response_id)
WHERE outcome = 'loaded' AND entry_no <= 90
QUALIFY row_number() OVER (PARTITION BY e.symbol, trade_date ORDER BY fetched_at DESC, response_id DESC) = 1

-- uses: response_entries, refresh_verdicts
SELECT e.symbol, CAST(trade_date AS TIMESTAMP) AS trade_ts, open_exact AS open_price, high_exact AS high_price,
       low_exact AS low_price, close_exact AS close_price, volume
FROM response_entries AS e JOIN refresh_verdicts USING (response_id)
WHERE reason IS NULL AND from_end <= 90

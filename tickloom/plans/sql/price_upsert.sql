-- uses: accepted_bars
SELECT * EXCLUDE (response_id) FROM accepted_bars
UNION ALL BY NAME SELECT * FROM stock_data ANTI JOIN accepted_bars USING (symbol, trade_date)

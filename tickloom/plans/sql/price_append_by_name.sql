-- uses: pooled_bars
SELECT * FROM stock_price
UNION ALL BY NAME
SELECT * EXCLUDE (source_table, preference)
FROM pooled_bars
WHERE source_table = 'price_history' AND coalesce(trade_date < (SELECT min(trade_date) FROM stock_price), true)

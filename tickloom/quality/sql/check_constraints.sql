-- uses: raw_table_profile
SELECT table_name, column_name, 'required' AS rule_name, null_count AS bad_rows
FROM raw_table_profile
WHERE table_name = 'price_history' OR column_name = 'user_id'
   OR table_name = 'stock_data' AND column_name IN ('symbol', 'trade_date')
UNION ALL SELECT 'stock_data', 'symbol', 'max_length', count(*) FROM stock_data WHERE length(symbol) > 5
UNION ALL SELECT 'price_history', 'symbol', 'max_length', count(*) FROM price_history WHERE length(symbol) > 10
UNION ALL SELECT 'user_session_channel', 'session_id', 'max_length', count(*)
          FROM user_session_channel WHERE length(session_id) > 32
UNION ALL SELECT 'user_session_channel', 'channel', 'max_length', count(*)
          FROM user_session_channel WHERE length(channel) > 32
UNION ALL SELECT 'session_timestamp', 'session_id', 'max_length', count(*)
          FROM session_timestamp WHERE length(session_id) > 32

-- uses: price_upsert, price_daily_increment, price_full_refresh, session_raw_load, session_load_then_summary
SELECT 'stock_data' AS table_name, 'raw_data' AS layer, count(*) AS row_count FROM price_upsert
UNION ALL SELECT 'stock_price', 'raw_data', count(*) FROM price_daily_increment
UNION ALL SELECT 'price_history', 'raw_data', count(*) FROM price_full_refresh
UNION ALL SELECT 'user_session_channel', 'raw_data', count(*)
          FROM session_raw_load WHERE target_table = 'user_session_channel'
UNION ALL SELECT 'session_timestamp', 'raw_data', count(*)
          FROM session_raw_load WHERE target_table = 'session_timestamp'
UNION ALL SELECT 'session_summary', 'analytics', count(*) FROM session_load_then_summary
UNION ALL SELECT 'final_prediction', 'analytics', CAST(coalesce(sum(bars + if(bars >= 3, 7, 0)), 0) AS BIGINT)
          FROM (SELECT count(*) AS bars FROM price_full_refresh GROUP BY symbol)

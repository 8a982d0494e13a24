SELECT 'price_history' AS table_name, symbol AS key_text, trade_ts AS key_ts, count(*) AS row_count,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS distinct_rows
FROM price_history GROUP BY symbol, trade_ts HAVING count(*) > 1
UNION ALL
SELECT 'user_session_channel', session_id, NULL, count(*), count(DISTINCT (user_id, channel))
FROM user_session_channel GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'session_timestamp', session_id, NULL, count(*), count(DISTINCT [ts])
FROM session_timestamp GROUP BY session_id HAVING count(*) > 1

SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count,
       CAST(longest AS INTEGER) AS max_length
FROM (
    SELECT 'stock_data', 'symbol', count(*), count(symbol), count(DISTINCT symbol), max(length(symbol)) FROM stock_data
    UNION ALL SELECT 'stock_data', 'trade_date', count(*), count(trade_date), count(DISTINCT trade_date), NULL
        FROM stock_data
    UNION ALL SELECT 'stock_data', 'open_price', count(*), count(open_price), count(DISTINCT open_price), NULL
        FROM stock_data
    UNION ALL SELECT 'stock_data', 'high_price', count(*), count(high_price), count(DISTINCT high_price), NULL
        FROM stock_data
    UNION ALL SELECT 'stock_data', 'low_price', count(*), count(low_price), count(DISTINCT low_price), NULL
        FROM stock_data
    UNION ALL SELECT 'stock_data', 'close_price', count(*), count(close_price), count(DISTINCT close_price), NULL
        FROM stock_data
    UNION ALL SELECT 'stock_data', 'volume', count(*), count(volume), count(DISTINCT volume), NULL FROM stock_data
    UNION ALL SELECT 'price_history', 'symbol', count(*), count(symbol), count(DISTINCT symbol), max(length(symbol))
        FROM price_history
    UNION ALL SELECT 'price_history', 'trade_ts', count(*), count(trade_ts), count(DISTINCT trade_ts), NULL
        FROM price_history
    UNION ALL SELECT 'price_history', 'open_price', count(*), count(open_price), count(DISTINCT open_price), NULL
        FROM price_history
    UNION ALL SELECT 'price_history', 'high_price', count(*), count(high_price), count(DISTINCT high_price), NULL
        FROM price_history
    UNION ALL SELECT 'price_history', 'low_price', count(*), count(low_price), count(DISTINCT low_price), NULL
        FROM price_history
    UNION ALL SELECT 'price_history', 'close_price', count(*), count(close_price), count(DISTINCT close_price), NULL
        FROM price_history
    UNION ALL SELECT 'price_history', 'volume', count(*), count(volume), count(DISTINCT volume), NULL FROM price_history
    UNION ALL SELECT 'stock_price', 'trade_date', count(*), count(trade_date), count(DISTINCT trade_date), NULL
        FROM stock_price
    UNION ALL SELECT 'stock_price', 'open_price', count(*), count(open_price), count(DISTINCT open_price), NULL
        FROM stock_price
    UNION ALL SELECT 'stock_price', 'close_price', count(*), count(close_price), count(DISTINCT close_price), NULL
        FROM stock_price
    UNION ALL SELECT 'stock_price', 'high_price', count(*), count(high_price), count(DISTINCT high_price), NULL
        FROM stock_price
    UNION ALL SELECT 'stock_price', 'low_price', count(*), count(low_price), count(DISTINCT low_price), NULL
        FROM stock_price
    UNION ALL SELECT 'stock_price', 'volume', count(*), count(volume), count(DISTINCT volume), NULL FROM stock_price
    UNION ALL SELECT 'stock_price', 'symbol', count(*), count(symbol), count(DISTINCT symbol), max(length(symbol))
        FROM stock_price
    UNION ALL SELECT 'user_session_channel', 'user_id', count(*), count(user_id), count(DISTINCT user_id), NULL
        FROM user_session_channel
    UNION ALL SELECT 'user_session_channel', 'session_id', count(*), count(session_id),
        count(DISTINCT session_id), max(length(session_id)) FROM user_session_channel
    UNION ALL SELECT 'user_session_channel', 'channel', count(*), count(channel),
        count(DISTINCT channel), max(length(channel)) FROM user_session_channel
    UNION ALL SELECT 'session_timestamp', 'session_id', count(*), count(session_id),
        count(DISTINCT session_id), max(length(session_id)) FROM session_timestamp
    UNION ALL SELECT 'session_timestamp', 'ts', count(*), count(ts), count(DISTINCT ts), NULL FROM session_timestamp
) AS profiles(table_name, column_name, row_count, filled, distinct_count, longest)

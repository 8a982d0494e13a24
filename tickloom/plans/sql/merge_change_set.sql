-- uses: accepted_bars
SELECT n.symbol, n.trade_date,
       CASE WHEN o.symbol IS NULL THEN 'insert'
            WHEN n.open_price = o.open_price AND n.high_price = o.high_price AND n.low_price = o.low_price
                 AND n.close_price = o.close_price AND n.volume = o.volume THEN 'unchanged'
            ELSE 'update' END AS merge_action,
       response_id, o.close_price AS old_close, n.close_price AS new_close
FROM accepted_bars AS n LEFT JOIN stock_data AS o ON n.symbol = o.symbol AND n.trade_date = o.trade_date

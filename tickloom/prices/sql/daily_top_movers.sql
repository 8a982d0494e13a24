-- uses: real_closes
SELECT trade_date, CASE WHEN daily_return > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(daily_return) DESC, symbol) AS INTEGER)
           AS place,
       symbol, daily_return
FROM real_closes
WHERE daily_return <> 0
QUALIFY place <= 10

-- uses: price_full_refresh
WITH bars AS (
    SELECT symbol, count(o.symbol) > 0 AS in_old, count(n.symbol) > 0 AS in_new,
           bool_or(n.open_price <> o.open_price OR n.high_price <> o.high_price OR n.low_price <> o.low_price
                   OR n.close_price <> o.close_price OR n.volume <> o.volume) AS differs
    FROM price_history AS o FULL JOIN price_full_refresh AS n USING (symbol, trade_ts)
    GROUP BY symbol, trade_ts
)
SELECT symbol, count(*) FILTER (NOT in_old) AS added, count(*) FILTER (NOT in_new) AS removed,
       count(*) FILTER (differs) AS changed, count(*) FILTER (NOT differs) AS unchanged
FROM bars
GROUP BY symbol

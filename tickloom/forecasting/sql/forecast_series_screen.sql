SELECT symbol, count(*) AS points, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts,
       CASE WHEN count(*) > count(DISTINCT trade_ts) THEN 'repeated_timestamp'
            WHEN count(*) < 3 THEN 'too_short'
            ELSE 'ok' END AS verdict,
       CASE WHEN bool_or(isodow(trade_ts) > 5) THEN 'daily' ELSE 'weekdays' END AS cadence
FROM price_history
GROUP BY symbol

-- uses: real_closes
SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM real_closes WHERE n > 1)
GROUP BY symbol
HAVING count(*) >= 30

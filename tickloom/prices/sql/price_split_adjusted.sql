-- uses: real_closes
WITH around AS (
    SELECT symbol, trade_date, close_price, lag(close_price) OVER by_date / close_price AS jump,
           lag(close_price, 2) OVER by_date / coalesce(lead(close_price) OVER by_date, close_price) AS lasting_jump,
           lead(close_price) OVER by_date IS NULL AS is_newest
    FROM real_closes
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
),
splits AS (
    SELECT symbol, trade_date, close_price, is_newest,
           list_filter([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10],
                       lambda r: abs(ln(jump / r)) <= 0.1 AND abs(ln(lasting_jump / r)) <= 0.2)[1] AS split_ratio
    FROM around
)
SELECT * EXCLUDE (is_newest), close_price / coalesce(product(split_ratio) OVER (
              PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
                  AS adjusted_close,
       is_newest AND split_ratio IS NOT NULL AS provisional
FROM splits

SELECT symbol,
       'https://quotes.example.invalid/query?function=TIME_SERIES_DAILY&symbol='
           || replace(replace(replace(url_encode(symbol), '%20', '+'), '%2A', '*'), '~', '%7E') AS url,
       count(*) AS listings
FROM watchlist
WHERE symbol IS NOT NULL
GROUP BY symbol

-- uses: dated_downloads, complete_downloads, missing_bars
SELECT run_date,
       (SELECT count(DISTINCT logical_ts) FROM dated_downloads WHERE trade_date = run_date) AS runs,
       (SELECT count(DISTINCT symbol) FROM dated_downloads WHERE trade_date = run_date) AS symbols_requested,
       (SELECT count(DISTINCT symbol) FROM complete_downloads WHERE trade_date = run_date) AS symbols_delivered,
       (SELECT count(*) FROM missing_bars WHERE trade_date = run_date) AS symbols_missing
FROM (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM dated_downloads
)

-- uses: response_load_audit
SELECT symbol, count(*) FILTER (outcome = 'loaded') AS accepted, count(*) FILTER (outcome <> 'loaded') AS refused,
       CAST(sum(submitted_rows) AS BIGINT) AS submitted_rows
FROM response_load_audit
GROUP BY symbol

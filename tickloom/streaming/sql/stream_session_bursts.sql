WITH marked AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id ORDER BY ts)) > 1800000000 AS opens
    FROM session_timestamp
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY ts) AS burst_no FROM marked)
GROUP BY session_id, burst_no

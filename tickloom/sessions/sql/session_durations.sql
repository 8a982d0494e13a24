-- uses: distinct_hits
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits,
       epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_micros, max(pause) AS longest_pause_micros
FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id ORDER BY ts)) AS pause FROM distinct_hits)
GROUP BY session_id

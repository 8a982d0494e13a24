SELECT CAST(date_trunc('week', ts) AS TIMESTAMP) AS hit_week, session_id, count(*) AS hits,
       CAST(sum(count(*)) OVER (PARTITION BY hit_week) AS BIGINT) AS week_hits
FROM session_timestamp
WHERE session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY hit_week, session_id
QUALIFY 100 * hits >= week_hits

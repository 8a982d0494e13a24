-- uses: session_raw_load
SELECT user_id, session_id, channel, first_ts AS session_timestamp,
       CAST(date_trunc('week', first_ts) AS TIMESTAMP) AS session_week
FROM session_raw_load
JOIN (SELECT session_id, min(ts) AS first_ts FROM session_raw_load GROUP BY session_id) USING (session_id)
WHERE target_table = 'user_session_channel' AND first_ts IS NOT NULL

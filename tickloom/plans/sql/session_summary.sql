SELECT user_id, session_id, channel, ts AS session_timestamp, CAST(date_trunc('week', ts) AS TIMESTAMP) AS session_week
FROM user_session_channel
JOIN (SELECT session_id, min(ts) AS ts FROM session_timestamp GROUP BY session_id) USING (session_id)
WHERE ts IS NOT NULL

SELECT date_trunc('hour', ts) AS hour_start, channel, count(*) AS hits
FROM session_timestamp
LEFT JOIN (SELECT session_id, min(channel) AS channel FROM user_session_channel GROUP BY session_id) USING (session_id)
WHERE ts IS NOT NULL
GROUP BY hour_start, channel

-- uses: session_summary
SELECT user_id,
       min(session_timestamp) AS first_ts,
       first(channel ORDER BY session_timestamp, session_id, channel NULLS FIRST) AS first_channel,
       max(session_timestamp) AS last_ts,
       last(channel ORDER BY session_timestamp, session_id, channel NULLS FIRST) AS last_channel,
       count(DISTINCT session_id) AS sessions
FROM session_summary
GROUP BY user_id

-- uses: session_summary
-- Each step of a user's path, with the channel of the next; null at the path's end.
SELECT min(channel) AS from_channel,
       lead(min(channel)) OVER (PARTITION BY user_id ORDER BY session_timestamp, session_id) AS to_channel
FROM session_summary
WHERE channel IS NOT NULL
GROUP BY user_id, session_id, session_timestamp

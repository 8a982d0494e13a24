-- uses: session_summary
SELECT grain, session_week, channel, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS user_count
FROM (
    SELECT 'week_channel' AS grain, session_week, channel, session_id, user_id FROM session_summary
    UNION ALL SELECT 'week', session_week, NULL, session_id, user_id FROM session_summary
    UNION ALL SELECT 'channel', NULL, channel, session_id, user_id FROM session_summary
    UNION ALL SELECT 'all', NULL, NULL, session_id, user_id FROM session_summary
)
GROUP BY grain, session_week, channel

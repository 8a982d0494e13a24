-- uses: loaded_records
SELECT target_table, user_id, session_id, channel, ts FROM loaded_records
UNION ALL SELECT 'user_session_channel', user_id, session_id, channel, NULL FROM user_session_channel
UNION ALL SELECT 'session_timestamp', NULL, session_id, NULL, ts FROM session_timestamp

SELECT DISTINCT session_id, ts FROM session_timestamp WHERE session_id IS NOT NULL AND ts IS NOT NULL

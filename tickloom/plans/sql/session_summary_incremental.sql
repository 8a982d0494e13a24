-- uses: session_summary, session_load_then_summary
SELECT user_id, session_id, channel, session_timestamp, session_week, CAST(sum(weight) AS BIGINT) AS copies_change
FROM (SELECT *, 1 AS weight FROM session_load_then_summary UNION ALL SELECT *, -1 FROM session_summary)
GROUP BY ALL
HAVING sum(weight) <> 0

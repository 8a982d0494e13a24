-- uses: session_summary
SELECT session_week, CAST(row_number() OVER (PARTITION BY session_week ORDER BY sessions DESC, user_id) AS INTEGER)
       AS place,
       user_id, sessions
FROM (SELECT session_week, user_id, count(DISTINCT session_id) AS sessions FROM session_summary GROUP BY ALL)
QUALIFY place <= 10

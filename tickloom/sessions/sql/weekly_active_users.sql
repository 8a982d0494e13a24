-- uses: session_summary
WITH active AS (SELECT DISTINCT user_id, session_week FROM session_summary),
kinds AS (
    SELECT *, NOT EXISTS (FROM active AS e WHERE e.user_id = a.user_id AND e.session_week < a.session_week) AS is_new,
           EXISTS (FROM active AS e WHERE e.user_id = a.user_id AND e.session_week = a.session_week - INTERVAL 7 DAY)
               AS stayed
    FROM active AS a
)
SELECT session_week, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_new) AS new_users, count(DISTINCT user_id) FILTER (stayed) AS retained_users,
       count(DISTINCT user_id) FILTER (NOT is_new AND NOT stayed) AS returning_users
FROM session_summary JOIN kinds USING (user_id, session_week)
GROUP BY session_week

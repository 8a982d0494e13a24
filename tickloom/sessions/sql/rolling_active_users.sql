-- uses: session_summary
WITH active AS (SELECT DISTINCT user_id, CAST(session_timestamp AS DATE) AS active_on FROM session_summary)
SELECT activity_date, count(DISTINCT user_id) FILTER (active_on = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT active_on AS activity_date FROM active)
JOIN active ON active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date

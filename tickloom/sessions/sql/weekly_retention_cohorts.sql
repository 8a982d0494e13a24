-- uses: session_summary
WITH cohorts AS (
    SELECT user_id, min(session_week) AS cohort_week, count(*) OVER (PARTITION BY min(session_week)) AS cohort_users
    FROM session_summary
    GROUP BY user_id
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, session_week) // 7 AS INTEGER) AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM session_summary JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users

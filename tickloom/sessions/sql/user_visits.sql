-- uses: distinct_hits
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000, true)
        AS opens
    FROM (SELECT DISTINCT user_id, session_id FROM user_session_channel) JOIN distinct_hits USING (session_id)
)
SELECT user_id, visit_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits,
       count(DISTINCT session_id) AS sessions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM marked)
GROUP BY user_id, visit_no

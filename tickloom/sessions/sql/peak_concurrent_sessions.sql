-- uses: session_durations
WITH started AS (SELECT DISTINCT first_ts, count(*) OVER (ORDER BY first_ts) AS so_far FROM session_durations),
ended AS (SELECT DISTINCT last_ts, count(*) OVER (ORDER BY last_ts) AS so_far FROM session_durations)
SELECT CAST(first_ts AS DATE) AS activity_date, started.so_far - coalesce(ended.so_far, 0) AS peak_sessions,
       first_ts AS peak_ts
FROM started ASOF LEFT JOIN ended ON first_ts > last_ts
QUALIFY row_number() OVER (PARTITION BY activity_date ORDER BY peak_sessions DESC, first_ts) = 1

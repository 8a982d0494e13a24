WITH c AS (SELECT session_id, count(*) AS total FROM user_session_channel GROUP BY session_id),
t AS (SELECT session_id, count(*) AS total, count(ts) AS timed FROM session_timestamp GROUP BY session_id)
SELECT session_id,
       CASE WHEN c.total IS NULL THEN 'no_channel_row'
            WHEN t.total IS NULL THEN 'no_timestamp_row'
            WHEN timed = 0 THEN 'only_null_times'
            WHEN c.total > 1 THEN 'several_channel_rows' END AS problem,
       coalesce(c.total, 0) AS channel_rows, coalesce(t.total, 0) AS timestamp_rows, coalesce(timed, 0) AS timed_rows
FROM c FULL JOIN t USING (session_id)
WHERE session_id IS NOT NULL AND problem IS NOT NULL

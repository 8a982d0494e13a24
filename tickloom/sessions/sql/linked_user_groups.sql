WITH RECURSIVE stars AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY session_id) AS other
    FROM user_session_channel
    WHERE session_id IS NOT NULL
),
links AS (SELECT user_id, other FROM stars UNION SELECT other, user_id FROM stars),
reached AS (
    SELECT DISTINCT user_id, user_id AS origin
    FROM user_session_channel
    WHERE user_id NOT IN (SELECT user_id FROM links WHERE other < user_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id

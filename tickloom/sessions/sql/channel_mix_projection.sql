-- uses: channel_paths, channel_transitions
WITH RECURSIVE shares AS (
    SELECT 0 AS step_no, from_channel AS channel,
           count(*) FILTER (to_channel IS NULL) / (SELECT count(*) FROM channel_paths WHERE to_channel IS NULL)
               AS user_share
    FROM channel_paths
    GROUP BY from_channel
    UNION ALL
    SELECT step_no + 1, coalesce(to_channel, channel), sum(user_share * coalesce(probability, 1))
    FROM shares LEFT JOIN channel_transitions ON from_channel = channel
    WHERE step_no < 20
    GROUP BY ALL
)
SELECT step_no, channel, coalesce(user_share, 0) AS user_share
FROM (SELECT CAST(unnest(range(21)) AS INTEGER) AS step_no, channel FROM shares WHERE shares.step_no = 0)
LEFT JOIN shares USING (step_no, channel)

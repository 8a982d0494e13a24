-- uses: channel_paths
SELECT from_channel, to_channel, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS probability
FROM channel_paths
WHERE to_channel IS NOT NULL
GROUP BY from_channel, to_channel

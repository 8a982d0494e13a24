-- uses: distinct_hits
SELECT session_id, min(ts) AS ts FROM distinct_hits GROUP BY session_id

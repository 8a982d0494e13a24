-- uses: response_documents
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(minutes_back) AS window_start, count(*) AS responses,
       count(*) FILTER (fault = 'bad_status') AS bad_status, count(*) FILTER (fault <> 'bad_status') AS bad_body
FROM (SELECT fetched_at, fault, unnest([0, 15, 30, 45]) AS minutes_back FROM response_documents)
GROUP BY window_start

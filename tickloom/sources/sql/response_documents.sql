-- Each response with its fault, or else its series object. Of a repeated member, the last counts.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM series_responses
),
members AS (
    SELECT response_id, arg_max(m.value, m.id) AS series, arg_max(m.type, m.id) AS series_type
    FROM objects, json_each(objects.document) AS m
    WHERE m.key = 'Time Series (Daily)'
    GROUP BY response_id
)
SELECT response_id, symbol, fetched_at, series,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN series_type IS DISTINCT FROM 'OBJECT' THEN 'no_series' END AS fault
FROM objects LEFT JOIN members USING (response_id)

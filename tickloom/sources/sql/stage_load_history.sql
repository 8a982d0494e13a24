-- uses: staged_records
WITH counts AS (SELECT file_id, count(*) AS total, count(reason) AS bad FROM staged_records GROUP BY file_id),
judged AS (
    SELECT file_id, coalesce(total, 0) AS total, coalesce(bad, 0) AS bad,
           nullif(regexp_extract(file_path, '(^|/)(user_session_channel|session_timestamp)\.csv$', 2), '')
               AS target_table,
           CASE WHEN target_table IS NULL THEN 'ignored'
                WHEN row_number() OVER (PARTITION BY file_path, csv_text ORDER BY modified_at, file_id) > 1
                    THEN 'skipped'
                WHEN bad > 0 THEN 'refused'
                ELSE 'loaded' END AS outcome
    FROM stage_files LEFT JOIN counts USING (file_id)
)
SELECT file_id, target_table, outcome,
       CASE WHEN outcome IN ('loaded', 'refused') THEN total END AS records,
       CASE WHEN outcome IN ('loaded', 'refused') THEN bad END AS bad_records,
       CASE WHEN outcome = 'loaded' THEN total ELSE 0 END AS rows_loaded
FROM judged

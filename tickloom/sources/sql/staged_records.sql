-- Every record of every session file, typed, with the reason if it is bad.
WITH files AS (
    SELECT file_id, regexp_extract(file_path, '(^|/)(user_session_channel|session_timestamp)\.csv$', 2) AS target_table,
           regexp_split_to_array(csv_text, '\r?\n') AS all_lines
    FROM stage_files
),
lines AS (
    SELECT file_id, target_table, generate_subscripts(all_lines, 1) AS line_no, unnest(all_lines) AS raw_line
    FROM files
    WHERE target_table <> ''
),
cut AS (
    SELECT *, target_table = 'user_session_channel' AS is_channel,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                              WHEN f NOT IN ('', '\N') THEN f END
           ) AS fields
    FROM lines
    WHERE line_no > 1 AND raw_line <> ''
),
typed AS (
    SELECT *,
           CASE WHEN is_channel AND regexp_full_match(fields[1], '-?[0-9]+')
                THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
           CASE WHEN is_channel THEN fields[2] ELSE fields[1] END AS session_id,
           CASE WHEN is_channel AND len(fields) = 2 THEN 'direct' WHEN is_channel THEN fields[3] END AS channel,
           CASE WHEN NOT is_channel AND fields[2] >= '0001' AND regexp_full_match(
                    fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
                THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS ts
    FROM cut
)
SELECT file_id, target_table, line_no, raw_line, user_id, session_id, channel, ts,
       CASE WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'quoting'
            WHEN NOT (len(fields) = 2 OR is_channel AND len(fields) = 3) THEN 'field_count'
            WHEN is_channel AND user_id IS NULL THEN 'user_id'
            WHEN length(session_id) > 32 OR length(channel) > 32 THEN 'too_long'
            WHEN NOT is_channel AND fields[2] IS NOT NULL AND ts IS NULL THEN 'ts' END AS reason
FROM typed

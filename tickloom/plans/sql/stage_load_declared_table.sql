WITH files AS (
    SELECT row_number() OVER () AS file_no, regexp_split_to_array(csv_text, '\r?\n') AS all_lines,
           CASE string_split(file_path, '/')[-1]
               WHEN 'user_session_channel.csv' THEN 'referrals' WHEN 'session_timestamp.csv' THEN 'hits'
               WHEN 'old_session_timestamp.csv' THEN 'old_hits' END AS target_table
    FROM (SELECT DISTINCT file_path, csv_text FROM stage_files)
),
lines AS (
    SELECT file_no, target_table, generate_subscripts(all_lines, 1) AS line_no, unnest(all_lines) AS line FROM files
),
cut AS (
    SELECT *, target_table = 'referrals' AS is_referral,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                              WHEN f NOT IN ('', '\N') THEN f END
           ) AS fields
    FROM lines
    WHERE target_table IS NOT NULL AND line_no > 1 AND line <> ''
),
typed AS (
    SELECT *, CASE WHEN is_referral THEN fields[1] END AS account_id,
           CASE WHEN is_referral THEN fields[2] ELSE fields[1] END AS visit_id,
           CASE WHEN is_referral THEN if(len(fields) < 3, 'unknown', fields[3]) END AS referrer,
           CASE WHEN is_referral THEN if(len(fields) < 4, 'none', fields[4]) END AS remark,
           CASE WHEN NOT is_referral AND fields[2] >= '0001' AND regexp_full_match(
                    fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
                THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS seen_at
    FROM cut
)
SELECT target_table, account_id, visit_id, referrer, remark, seen_at
FROM typed
QUALIFY bool_and(
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') AND CASE
        WHEN is_referral THEN len(fields) BETWEEN 2 AND 4 AND account_id IS NOT NULL
                              AND length(coalesce(referrer, '')) <= 64
        ELSE len(fields) = 2 AND length(coalesce(visit_id, '')) <= 40 AND (seen_at IS NULL) = (fields[2] IS NULL) END
) OVER (PARTITION BY file_no)

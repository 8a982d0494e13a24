-- uses: staged_records
SELECT file_id, line_no, target_table, user_id, session_id, channel, ts FROM staged_records WHERE reason IS NULL

-- uses: staged_records
SELECT file_id, line_no, reason, raw_line FROM staged_records WHERE reason IS NOT NULL

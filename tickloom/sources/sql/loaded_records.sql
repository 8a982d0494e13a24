-- uses: staged_records, stage_load_history
SELECT r.target_table, file_path, user_id, session_id, channel, ts
FROM staged_records AS r JOIN stage_load_history USING (file_id) JOIN stage_files USING (file_id)
WHERE outcome = 'loaded'

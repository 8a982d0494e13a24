-- uses: loaded_records
SELECT * FROM loaded_records

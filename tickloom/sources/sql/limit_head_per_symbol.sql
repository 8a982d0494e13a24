-- uses: series_entries
SELECT * FROM series_entries WHERE entry_no <= 90

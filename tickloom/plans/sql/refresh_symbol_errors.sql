-- uses: refresh_verdicts
SELECT * FROM refresh_verdicts WHERE reason IS NOT NULL

-- uses: session_summary
SELECT * FROM session_summary

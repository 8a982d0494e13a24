-- uses: response_documents, response_entries
WITH counts AS (
    SELECT response_id, count(*) AS total, min(entry_no) FILTER (entry_no <= 90 AND NOT well_formed) AS first_bad
    FROM response_entries
    GROUP BY response_id
)
SELECT response_id, symbol,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN length(symbol) > 5 THEN 'long_symbol'
            WHEN first_bad IS NOT NULL THEN 'bad_entry'
            ELSE 'loaded' END AS outcome,
       CAST(CASE WHEN fault IS NULL THEN coalesce(total, 0) END AS INTEGER) AS entries,
       CASE WHEN outcome = 'loaded' THEN least(entries, 90) ELSE 0 END AS submitted_rows,
       CASE WHEN outcome = 'bad_entry' THEN first_bad END AS first_bad_entry
FROM response_documents LEFT JOIN counts USING (response_id)

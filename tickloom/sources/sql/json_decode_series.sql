-- uses: response_documents, response_entries
SELECT response_id, symbol, fault, CAST(CASE WHEN fault IS NULL THEN coalesce(total, 0) END AS INTEGER) AS entries
FROM response_documents
LEFT JOIN (SELECT response_id, count(*) AS total FROM response_entries GROUP BY response_id) USING (response_id)

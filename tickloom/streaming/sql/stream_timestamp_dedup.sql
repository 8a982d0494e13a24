-- uses: distinct_hits
SELECT * FROM distinct_hits

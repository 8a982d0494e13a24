-- uses: response_documents
-- Every entry of every usable response, with its prices both as doubles and as exact decimals.
WITH usable AS (SELECT * FROM response_documents WHERE fault IS NULL),
named AS (
    SELECT response_id, symbol, fetched_at, e.key AS date_text, min(e.id) AS first_id,
           CASE WHEN arg_max(e.type, e.id) = 'OBJECT' THEN arg_max(e.value, e.id) END AS entry
    FROM usable, json_each(usable.series) AS e
    GROUP BY response_id, symbol, fetched_at, e.key
),
fields AS (
    SELECT response_id, date_text, f.key AS field,
           CASE WHEN arg_max(f.type, f.id) = 'VARCHAR' THEN arg_max(f.value, f.id) ->> '$' END AS content
    FROM named, json_each(named.entry) AS f
    GROUP BY response_id, date_text, f.key
),
texts AS (
    SELECT response_id, date_text,
           max(content) FILTER (field = '1. open') AS o, max(content) FILTER (field = '2. high') AS h,
           max(content) FILTER (field = '3. low') AS l, max(content) FILTER (field = '4. close') AS c,
           max(content) FILTER (field = '5. volume' AND NOT contains(content, '.')) AS v
    FROM fields
    WHERE regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
    GROUP BY response_id, date_text
),
typed AS (
    SELECT response_id, symbol, fetched_at, date_text,
           CAST(row_number() OVER (PARTITION BY response_id ORDER BY first_id) AS INTEGER) AS entry_no,
           row_number() OVER (PARTITION BY response_id ORDER BY first_id DESC) AS from_end,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
                THEN TRY_CAST(date_text AS DATE) END AS trade_date,
           TRY_CAST(o AS DOUBLE) AS open_price, TRY_CAST(h AS DOUBLE) AS high_price,
           TRY_CAST(l AS DOUBLE) AS low_price, TRY_CAST(c AS DOUBLE) AS close_price,
           TRY_CAST(o AS DECIMAL(10, 4)) AS open_exact, TRY_CAST(h AS DECIMAL(10, 4)) AS high_exact,
           TRY_CAST(l AS DECIMAL(10, 4)) AS low_exact, TRY_CAST(c AS DECIMAL(10, 4)) AS close_exact,
           TRY_CAST(v AS BIGINT) AS volume, (o || h || l || c) IS NOT NULL AS has_prices
    FROM named LEFT JOIN texts USING (response_id, date_text)
)
SELECT *, has_prices AND trade_date IS NOT NULL AND volume IS NOT NULL AS well_formed,
       (open_exact + high_exact + low_exact + close_exact) IS NOT NULL AS in_range
FROM typed

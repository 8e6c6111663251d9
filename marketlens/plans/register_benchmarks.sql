WITH t AS (SELECT DISTINCT symbol_code FROM index_closes WHERE symbol_code IS NOT NULL
           AND symbol_code NOT IN (SELECT symbol_code FROM listed_symbols WHERE symbol_code IS NOT NULL))
SELECT (SELECT max(symbol_id) FROM listed_symbols) + row_number() OVER (ORDER BY symbol_code) AS symbol_id,
       symbol_code, symbol_code || ' Index' AS company_name, CAST(1 AS BIGINT) AS sector_id,
       'Index' AS industry, CAST(NULL AS BIGINT) AS market_cap, 'USD' AS currency, 'INDEX' AS exchange,
       'United States' AS country, true AS is_benchmark,
       (SELECT max(price_date) FROM stored_bars WHERE is_active) AS metadata_date, true AS is_active
FROM t

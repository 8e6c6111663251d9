WITH c AS (SELECT symbol_code, price_date, max(close_price) AS close_price FROM index_closes
           WHERE close_price IS NOT NULL AND NOT isnan(close_price) GROUP BY symbol_code, price_date),
r AS (SELECT *, TRY_CAST(close_price AS DECIMAL(12,4)) AS cp FROM c),
reg AS (SELECT DISTINCT symbol_code FROM index_closes WHERE symbol_code IS NOT NULL
        AND symbol_code NOT IN (SELECT symbol_code FROM listed_symbols WHERE symbol_code IS NOT NULL)),
k AS (SELECT symbol_code, symbol_id FROM listed_symbols
      UNION ALL
      SELECT symbol_code, (SELECT max(symbol_id) FROM listed_symbols) + row_number() OVER (ORDER BY symbol_code)
      FROM reg)
SELECT k.symbol_id AS symbol_key,
       CAST(year(r.price_date) * 10000 + month(r.price_date) * 100 + day(r.price_date) AS INTEGER) AS date_key,
       r.symbol_code, r.price_date, r.cp AS close_price
FROM r JOIN k ON r.symbol_code = k.symbol_code
WHERE r.cp IS NOT NULL AND r.cp >= 0

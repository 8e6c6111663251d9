-- with: visible_features
SELECT f.symbol_key, f.symbol_code, f.price_date, s.sector_id
FROM facts f LEFT JOIN listed_symbols s ON f.symbol_key = s.symbol_id
WHERE f.symbol_key NOT IN (SELECT symbol_id FROM granted)

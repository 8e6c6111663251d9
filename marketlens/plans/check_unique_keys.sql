SELECT 'sector_name' AS check_name, sector_name AS key_value, count(*) AS row_count
FROM sector_dim WHERE sector_name IS NOT NULL GROUP BY sector_name HAVING count(*) > 1
UNION ALL
SELECT 'sector_code', sector_code, count(*) FROM sector_dim WHERE sector_code IS NOT NULL
GROUP BY sector_code HAVING count(*) > 1
UNION ALL
SELECT 'ticker', symbol_code, count(*) FROM listed_symbols WHERE symbol_code IS NOT NULL
GROUP BY symbol_code HAVING count(*) > 1
UNION ALL
SELECT 'symbol_date', CAST(symbol_id AS VARCHAR) || '|' || strftime(price_date, '%Y-%m-%d'), count(*)
FROM stored_bars WHERE symbol_id IS NOT NULL AND price_date IS NOT NULL
GROUP BY symbol_id, price_date HAVING count(*) > 1
UNION ALL
SELECT 'login_sector', login_name || '|' || CAST(sector_id AS VARCHAR), count(*) FROM access_grants
WHERE login_name IS NOT NULL AND sector_id IS NOT NULL GROUP BY login_name, sector_id HAVING count(*) > 1

SELECT 'symbol_sector' AS check_name, CAST(sector_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM listed_symbols WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sector_dim WHERE sector_id IS NOT NULL)
GROUP BY sector_id
UNION ALL
SELECT 'grant_sector', CAST(sector_id AS VARCHAR), count(*) FROM access_grants
WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sector_dim WHERE sector_id IS NOT NULL)
GROUP BY sector_id
UNION ALL
SELECT 'bar_symbol', CAST(symbol_id AS VARCHAR), count(*) FROM stored_bars
WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT symbol_id FROM listed_symbols WHERE symbol_id IS NOT NULL)
GROUP BY symbol_id
UNION ALL
SELECT 'bar_calendar', strftime(price_date, '%Y-%m-%d'), count(*) FROM stored_bars
WHERE price_date IS NOT NULL AND price_date NOT BETWEEN DATE '2021-01-01' AND DATE '2027-12-31'
GROUP BY price_date

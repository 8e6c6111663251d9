SELECT s.symbol_code, s.company_name, d.sector_name AS sector, s.industry, s.exchange, s.country
FROM listed_symbols s JOIN sector_dim d ON s.sector_id = d.sector_id
WHERE s.is_active AND NOT s.is_benchmark
ORDER BY s.symbol_code

WITH l AS (SELECT s.symbol_code, s.company_name, d.sector_name AS sector, s.industry, s.exchange, s.country
FROM listed_symbols s JOIN sector_dim d ON s.sector_id = d.sector_id
WHERE s.is_active AND NOT s.is_benchmark),
g AS (SELECT sector, count(*) AS symbol_count FROM l GROUP BY sector)
SELECT sector, symbol_count,
       CAST(sum(symbol_count) OVER () AS BIGINT) AS total_symbols,
       count(*) OVER () AS total_sectors
FROM g

WITH c AS (
  SELECT b.symbol_id, b.symbol_code, b.price_date, b.open_price, b.high_price, b.low_price,
         b.close_price, b.volume, s.sector_id, s.company_name, s.industry, b.created_at
  FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
  WHERE b.is_active AND b.created_at > TIMESTAMP '1970-01-01 00:00:00'),
r AS (SELECT *, row_number() OVER (ORDER BY created_at, symbol_code, price_date) - 1 AS k FROM c)
SELECT CAST(k // 5000 + 1 AS INTEGER) AS page, CAST(k % 5000 + 1 AS INTEGER) AS position,
       symbol_id, price_date, created_at
FROM r

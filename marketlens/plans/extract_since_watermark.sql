WITH c AS (
  SELECT b.symbol_id, b.symbol_code, b.price_date, b.open_price, b.high_price, b.low_price,
         b.close_price, b.volume, s.sector_id, s.company_name, s.industry, b.created_at
  FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
  WHERE b.is_active AND b.created_at > TIMESTAMP '2019-01-01 00:00:00')
SELECT * FROM c ORDER BY created_at, symbol_code, price_date LIMIT 50000

WITH c AS (
  SELECT price_date, symbol_code, max(close_price) AS close_price FROM index_closes
  WHERE close_price IS NOT NULL AND NOT isnan(close_price) GROUP BY price_date, symbol_code),
m AS (SELECT price_date, map_from_entries(list(struct_pack(k := symbol_code, v := close_price))) AS closes
      FROM c GROUP BY price_date)
SELECT b.symbol_code, b.price_date, b.close_price,
       coalesce(m.closes, MAP {}::MAP(VARCHAR, DOUBLE)) AS index_closes
FROM stored_bars b LEFT JOIN m ON b.price_date = m.price_date
WHERE b.is_active

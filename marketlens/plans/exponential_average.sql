WITH RECURSIVE b AS (
  SELECT symbol_code, price_date, CAST(close_price AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY symbol_code ORDER BY price_date) AS rn
  FROM stored_bars WHERE is_active
),
e AS (
  SELECT symbol_code, price_date, rn, x AS ema FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol_code, b.price_date, b.rn, (2.0 / 201) * b.x + (1 - 2.0 / 201) * e.ema
  FROM e JOIN b ON b.symbol_code = e.symbol_code AND b.rn = e.rn + 1
)
SELECT symbol_code, price_date, ema FROM e

WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
f AS (SELECT *, first_value(close_price) OVER (PARTITION BY symbol_code, year(price_date)
                ORDER BY price_date) AS f FROM b)
SELECT symbol_code, price_date,
  CASE WHEN f = 0 THEN NULL ELSE CAST(close_price AS DOUBLE) / CAST(f AS DOUBLE) - 1 END AS return_ytd
FROM f

WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
p AS (SELECT *, lag(x) OVER (PARTITION BY symbol_code ORDER BY price_date) AS px FROM b)
SELECT symbol_code, price_date,
       CASE WHEN px IS NULL OR px = 0 THEN NULL ELSE x / px - 1 END AS daily_return
FROM p

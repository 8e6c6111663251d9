WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
p AS (SELECT *, lag(x) OVER (PARTITION BY symbol_code ORDER BY price_date) AS px FROM b),
r AS (SELECT *, CASE WHEN px IS NULL OR px = 0 THEN NULL ELSE x / px - 1 END AS ret FROM p)
SELECT symbol_code, price_date,
  CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 * sqrt(252) END AS volatility_20d
FROM r
WINDOW w20 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
)
SELECT symbol_code, price_date,
  CASE WHEN count(*) OVER w5 = 5 THEN CAST(avg(close_price) OVER w5 AS DOUBLE) END AS ma_5,
  CASE WHEN count(*) OVER w20 = 20 THEN CAST(avg(close_price) OVER w20 AS DOUBLE) END AS ma_20,
  CASE WHEN count(*) OVER w50 = 50 THEN CAST(avg(close_price) OVER w50 AS DOUBLE) END AS ma_50
FROM b
WINDOW w5 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)

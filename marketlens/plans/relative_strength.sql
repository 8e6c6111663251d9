WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
p AS (SELECT *, x - lag(x) OVER (PARTITION BY symbol_code ORDER BY price_date) AS d FROM b),
g AS (SELECT *, CASE WHEN d IS NULL THEN NULL WHEN d > 0 THEN d ELSE 0.0 END AS gain,
                CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN -d ELSE 0.0 END AS loss FROM p),
m AS (SELECT *, count(d) OVER w14 AS n, avg(gain) OVER w14 AS ag, avg(loss) OVER w14 AS al FROM g
      WINDOW w14 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol_code, price_date,
  CASE WHEN n = 14 THEN 100.0 - 100.0 / (1.0 + ag / CASE WHEN al = 0 THEN 1e-9 ELSE al END) END AS rsi_14
FROM m

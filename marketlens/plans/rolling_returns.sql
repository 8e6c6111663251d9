WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
l AS (SELECT *, lag(close_price, 5) OVER w AS c5, lag(close_price, 20) OVER w AS c20,
             lag(close_price, 60) OVER w AS c60 FROM b
      WINDOW w AS (PARTITION BY symbol_code ORDER BY price_date))
SELECT symbol_code, price_date,
  CASE WHEN c5 IS NULL OR c5 = 0 THEN NULL ELSE CAST(close_price - c5 AS DOUBLE) / CAST(c5 AS DOUBLE) END AS return_5d,
  CASE WHEN c20 IS NULL OR c20 = 0 THEN NULL ELSE CAST(close_price - c20 AS DOUBLE) / CAST(c20 AS DOUBLE) END AS return_20d,
  CASE WHEN c60 IS NULL OR c60 = 0 THEN NULL ELSE CAST(close_price - c60 AS DOUBLE) / CAST(c60 AS DOUBLE) END AS return_60d
FROM l

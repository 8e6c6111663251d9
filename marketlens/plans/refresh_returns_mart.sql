WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
l AS (SELECT *, lag(close_price, 5) OVER w AS c5, lag(close_price, 20) OVER w AS c20,
             lag(close_price, 60) OVER w AS c60,
             first_value(close_price) OVER (PARTITION BY symbol_code, year(price_date) ORDER BY price_date) AS f
      FROM b WINDOW w AS (PARTITION BY symbol_code ORDER BY price_date))
SELECT symbol_id, symbol_code, price_date,
  CAST(year(price_date) * 10000 + month(price_date) * 100 + day(price_date) AS INTEGER) AS date_key,
  close_price,
  CASE WHEN c5 IS NULL OR c5 = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((close_price - c5) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(c5 * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((close_price - c5) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(c5 * 10000) AS HUGEINT))) // (2 * abs(CAST(round(c5 * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS return_5d,
  CASE WHEN c20 IS NULL OR c20 = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((close_price - c20) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(c20 * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((close_price - c20) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(c20 * 10000) AS HUGEINT))) // (2 * abs(CAST(round(c20 * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS return_20d,
  CASE WHEN c60 IS NULL OR c60 = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((close_price - c60) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(c60 * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((close_price - c60) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(c60 * 10000) AS HUGEINT))) // (2 * abs(CAST(round(c60 * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS return_60d,
  CASE WHEN f IS NULL OR f = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((close_price - f) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(f * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((close_price - f) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(f * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS return_ytd,
  (SELECT max(landed_at) FROM bar_landing) AS refreshed_at
FROM l

-- with: stage_landed_prices
, a AS (SELECT DISTINCT symbol_code, price_date FROM stored_bars WHERE is_active),
days AS (SELECT DISTINCT price_date FROM a),
span AS (SELECT symbol_code, min(price_date) AS lo, max(price_date) AS hi FROM a GROUP BY symbol_code),
every AS (
  SELECT s.symbol_code, d.price_date, a.price_date IS NULL AS missing
  FROM span s JOIN days d ON d.price_date BETWEEN s.lo AND s.hi
  LEFT JOIN a ON a.symbol_code = s.symbol_code AND a.price_date = d.price_date),
runs AS (SELECT *, count(*) FILTER (NOT missing) OVER (PARTITION BY symbol_code ORDER BY price_date) AS run FROM every)
SELECT r.symbol_code, min(r.price_date) AS first_missing, max(r.price_date) AS last_missing,
       count(*) AS missing_days, count(f.landing_id) AS fillable_days
FROM runs r LEFT JOIN staged f ON f.symbol_code = r.symbol_code AND f.price_date = r.price_date
WHERE r.missing GROUP BY r.symbol_code, r.run

WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
),
m AS (SELECT *, count(*) OVER w20 AS n, CAST(avg(close_price) OVER w20 AS DOUBLE) AS mu,
             stddev_samp(x) OVER w20 AS sd FROM b
      WINDOW w20 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
u AS (SELECT *, CASE WHEN n = 20 THEN mu + 2 * sd END AS bb_upper,
                CASE WHEN n = 20 THEN mu - 2 * sd END AS bb_lower FROM m)
SELECT symbol_code, price_date, bb_upper, bb_lower,
       (x - bb_lower) / (bb_upper - bb_lower + 1e-9) AS bb_position
FROM u

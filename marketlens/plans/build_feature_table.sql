WITH RECURSIVE b AS (
  SELECT symbol_id, symbol_code, price_date, created_at, close_price AS cp,
         CAST(close_price AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY symbol_code ORDER BY price_date) AS rn
  FROM stored_bars WHERE is_active
),
e AS (
  SELECT symbol_code, rn, x AS ema_fast, x AS ema_slow, CAST(0 AS DOUBLE) AS macd_signal
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol_code, b.rn,
         (2.0 / 13) * b.x + (1 - 2.0 / 13) * e.ema_fast,
         (2.0 / 27) * b.x + (1 - 2.0 / 27) * e.ema_slow,
         (2.0 / 10) * (((2.0 / 13) * b.x + (1 - 2.0 / 13) * e.ema_fast)
                       - ((2.0 / 27) * b.x + (1 - 2.0 / 27) * e.ema_slow))
           + (1 - 2.0 / 10) * e.macd_signal
  FROM e JOIN b ON b.symbol_code = e.symbol_code AND b.rn = e.rn + 1
),
nb AS (
  SELECT *, lag(x) OVER s AS px, lead(cp) OVER s AS next_cp
  FROM b WINDOW s AS (PARTITION BY symbol_code ORDER BY price_date)
),
ret AS (
  SELECT *, CASE WHEN px IS NULL OR px = 0 THEN NULL ELSE x / px - 1 END AS daily_return,
         CASE WHEN x - px IS NULL THEN NULL WHEN x - px > 0 THEN x - px ELSE 0.0 END AS gain,
         CASE WHEN x - px IS NULL THEN NULL WHEN x - px < 0 THEN px - x ELSE 0.0 END AS loss
  FROM nb
),
agg AS (
  SELECT *,
    count(*) OVER w5 AS n5, CAST(avg(cp) OVER w5 AS DOUBLE) AS m5,
    count(*) OVER w20 AS n20, CAST(avg(cp) OVER w20 AS DOUBLE) AS m20, stddev_samp(x) OVER w20 AS s20,
    count(*) OVER w50 AS n50, CAST(avg(cp) OVER w50 AS DOUBLE) AS m50,
    count(daily_return) OVER w20 AS nr20, stddev_samp(daily_return) OVER w20 AS sr20,
    count(gain) OVER w14 AS nd14, avg(gain) OVER w14 AS g14, avg(loss) OVER w14 AS l14
  FROM ret
  WINDOW w5 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol_code ORDER BY price_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
bands AS (
  SELECT agg.*,
    CASE WHEN n20 = 20 THEN m20 + 2 * s20 END AS bb_upper,
    CASE WHEN n20 = 20 THEN m20 - 2 * s20 END AS bb_lower
  FROM agg
),
features AS (
  SELECT bands.symbol_id, bands.symbol_code, bands.price_date, bands.created_at,
    bands.x AS close_price, bands.daily_return,
    CASE WHEN n5 = 5 THEN m5 END AS ma_5,
    CASE WHEN n20 = 20 THEN m20 END AS ma_20,
    CASE WHEN n50 = 50 THEN m50 END AS ma_50,
    CASE WHEN nr20 = 20 THEN sr20 * sqrt(252) END AS volatility_20d,
    CASE WHEN nd14 = 14 THEN 100.0 - 100.0 / (1.0 + g14 / CASE WHEN l14 = 0 THEN 1e-9 ELSE l14 END) END AS rsi_14,
    e.ema_fast - e.ema_slow AS macd, e.macd_signal,
    bb_upper, bb_lower,
    (bands.x - bb_lower) / (bb_upper - bb_lower + 1e-9) AS bb_position,
    CAST(CASE WHEN next_cp > cp THEN 1 ELSE 0 END AS INTEGER) AS target_next_day_up
  FROM bands JOIN e ON bands.symbol_code = e.symbol_code AND bands.rn = e.rn
),
latest AS (
  SELECT f.*, s.company_name, d.sector_name, d.sector_code
  FROM (SELECT * FROM features
        QUALIFY row_number() OVER (PARTITION BY symbol_code ORDER BY price_date DESC) = 1) f
  JOIN listed_symbols s ON f.symbol_id = s.symbol_id
  JOIN sector_dim d ON s.sector_id = d.sector_id
)
SELECT symbol_code, price_date, close_price, daily_return, ma_5, ma_20, ma_50, volatility_20d,
       rsi_14, macd, macd_signal, bb_upper, bb_lower, bb_position, target_next_day_up
FROM features

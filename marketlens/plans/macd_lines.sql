WITH RECURSIVE b AS (
  SELECT symbol_code, price_date, CAST(close_price AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY symbol_code ORDER BY price_date) AS rn
  FROM stored_bars WHERE is_active
),
e AS (
  SELECT symbol_code, price_date, rn, x AS ema_fast, x AS ema_slow, CAST(0 AS DOUBLE) AS macd_signal
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol_code, b.price_date, b.rn,
         (2.0 / 13) * b.x + (1 - 2.0 / 13) * e.ema_fast,
         (2.0 / 27) * b.x + (1 - 2.0 / 27) * e.ema_slow,
         (2.0 / 10) * (((2.0 / 13) * b.x + (1 - 2.0 / 13) * e.ema_fast)
                       - ((2.0 / 27) * b.x + (1 - 2.0 / 27) * e.ema_slow))
           + (1 - 2.0 / 10) * e.macd_signal
  FROM e JOIN b ON b.symbol_code = e.symbol_code AND b.rn = e.rn + 1
)
SELECT symbol_code, price_date, ema_fast, ema_slow, ema_fast - ema_slow AS macd, macd_signal
FROM e

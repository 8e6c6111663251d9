-- with: build_feature_table
, held AS (
  SELECT *, lead(close_price) OVER (PARTITION BY symbol_code ORDER BY price_date) / nullif(close_price, 0) - 1 AS next_return
  FROM features),
listed AS (
  SELECT price_date, next_return, unnest([
    {'indicator': 'daily_return', 'v': daily_return}, {'indicator': 'volatility_20d', 'v': volatility_20d},
    {'indicator': 'rsi_14', 'v': rsi_14}, {'indicator': 'bb_position', 'v': bb_position},
    {'indicator': 'ma_5/close', 'v': ma_5 / close_price}, {'indicator': 'ma_20/close', 'v': ma_20 / close_price},
    {'indicator': 'ma_50/close', 'v': ma_50 / close_price}, {'indicator': 'macd/close', 'v': macd / close_price},
    {'indicator': 'macd_signal/close', 'v': macd_signal / close_price}], recursive := true)
  FROM held WHERE next_return IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY indicator, price_date) AS n,
         rank() OVER (PARTITION BY indicator, price_date ORDER BY round(v, 6)) - 1 AS below
  FROM listed WHERE v IS NOT NULL),
daily AS (
  SELECT indicator, CAST(1 + (5 * below) // n AS INTEGER) AS fifth, price_date, count(*) AS bars,
         avg(next_return) AS earned, count(*) FILTER (next_return > 0) AS ups
  FROM ranked WHERE n >= 5 GROUP BY ALL)
SELECT indicator, fifth, CAST(sum(bars) AS BIGINT) AS symbol_days, count(*) AS dates, avg(earned) AS mean_return,
       sum(ups) / sum(bars) AS up_share
FROM daily GROUP BY indicator, fifth

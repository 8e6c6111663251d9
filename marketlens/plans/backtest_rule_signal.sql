-- with: build_feature_table
, d AS (
  SELECT symbol_code, close_price,
         TRY_CAST(rsi_14 AS DECIMAL(6,2)) AS rsi, TRY_CAST(macd AS DECIMAL(14,6)) AS m, TRY_CAST(macd_signal AS DECIMAL(14,6)) AS s,
         lead(close_price) OVER (PARTITION BY symbol_code ORDER BY price_date) / nullif(close_price, 0) AS growth
  FROM features),
g AS (SELECT symbol_code, growth, coalesce(m > s AND rsi <= 70, false) AS buy FROM d WHERE rsi IS NOT NULL AND growth IS NOT NULL)
SELECT symbol_code, count(*) AS signal_days, count(*) FILTER (buy) AS buy_days,
       count(*) FILTER (buy = (growth > 1)) AS hits, count(*) FILTER (buy = (growth > 1)) / count(*) AS hit_rate,
       coalesce(product(growth) FILTER (buy), 1.0) AS strategy_growth, product(growth) AS hold_growth
FROM g GROUP BY symbol_code

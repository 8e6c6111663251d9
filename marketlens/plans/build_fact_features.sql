-- with: build_feature_table
, typed AS (
  SELECT symbol_id AS symbol_key,
         CAST(year(price_date) * 10000 + month(price_date) * 100 + day(price_date) AS INTEGER) AS date_key,
         symbol_code, price_date,
         daily_return, TRY_CAST(daily_return AS DECIMAL(10,6)) AS t_daily_return,
         ma_5, TRY_CAST(ma_5 AS DECIMAL(12,4)) AS t_ma_5,
         ma_20, TRY_CAST(ma_20 AS DECIMAL(12,4)) AS t_ma_20,
         ma_50, TRY_CAST(ma_50 AS DECIMAL(12,4)) AS t_ma_50,
         volatility_20d, TRY_CAST(volatility_20d AS DECIMAL(10,6)) AS t_volatility_20d,
         rsi_14, TRY_CAST(rsi_14 AS DECIMAL(6,2)) AS t_rsi_14,
         macd, TRY_CAST(macd AS DECIMAL(14,6)) AS t_macd,
         macd_signal, TRY_CAST(macd_signal AS DECIMAL(14,6)) AS t_macd_signal,
         bb_upper, TRY_CAST(bb_upper AS DECIMAL(12,4)) AS t_bb_upper,
         bb_lower, TRY_CAST(bb_lower AS DECIMAL(12,4)) AS t_bb_lower,
         bb_position, TRY_CAST(bb_position AS DECIMAL(10,6)) AS t_bb_position,
         target_next_day_up
  FROM features)
SELECT symbol_key, date_key, symbol_code, price_date, t_daily_return AS daily_return, t_ma_5 AS ma_5,
       t_ma_20 AS ma_20, t_ma_50 AS ma_50, t_volatility_20d AS volatility_20d, t_rsi_14 AS rsi_14,
       t_macd AS macd, t_macd_signal AS macd_signal, t_bb_upper AS bb_upper, t_bb_lower AS bb_lower,
       t_bb_position AS bb_position, target_next_day_up
FROM typed
WHERE (daily_return IS NULL OR t_daily_return IS NOT NULL) AND (ma_5 IS NULL OR t_ma_5 IS NOT NULL)
  AND (ma_20 IS NULL OR t_ma_20 IS NOT NULL) AND (ma_50 IS NULL OR t_ma_50 IS NOT NULL)
  AND (volatility_20d IS NULL OR t_volatility_20d IS NOT NULL) AND (rsi_14 IS NULL OR t_rsi_14 IS NOT NULL)
  AND (macd IS NULL OR t_macd IS NOT NULL) AND (macd_signal IS NULL OR t_macd_signal IS NOT NULL)
  AND (bb_upper IS NULL OR t_bb_upper IS NOT NULL) AND (bb_lower IS NULL OR t_bb_lower IS NOT NULL)
  AND (bb_position IS NULL OR t_bb_position IS NOT NULL)

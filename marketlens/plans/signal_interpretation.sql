-- with: build_feature_table
SELECT symbol_code, price_date,
  CASE WHEN target_next_day_up = 1 THEN 'BUY' ELSE 'SELL' END AS signal,
  CASE WHEN rsi_14 IS NULL THEN 'no data' WHEN rsi_14 > 70 THEN 'overbought'
       WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_zone,
  CASE WHEN macd IS NULL THEN 'no data' WHEN macd > coalesce(macd_signal, 0) THEN 'bullish'
       ELSE 'bearish' END AS macd_bias,
  CASE WHEN bb_position IS NULL THEN 'no data' WHEN bb_position > 0.8 THEN 'near upper'
       WHEN bb_position < 0.2 THEN 'near lower' ELSE 'mid-band' END AS band_zone,
  CASE WHEN ma_5 IS NULL OR ma_20 IS NULL THEN NULL WHEN ma_5 > ma_20 THEN 'golden'
       ELSE 'death' END AS ma_cross
FROM latest

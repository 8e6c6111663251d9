-- with: build_feature_table
SELECT symbol_code, company_name, sector_name, sector_code, price_date, daily_return, ma_5, ma_20,
       ma_50, rsi_14, macd, macd_signal, volatility_20d, bb_upper, bb_lower, bb_position,
       target_next_day_up
FROM latest

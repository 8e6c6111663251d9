-- with: build_feature_table
SELECT symbol_code, company_name, sector_name, price_date, rsi_14, macd, macd_signal, bb_position,
       ma_5, ma_20, volatility_20d, target_next_day_up
FROM latest WHERE symbol_code = 'QVMX'

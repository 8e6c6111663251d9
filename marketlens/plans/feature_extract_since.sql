-- with: build_feature_table
SELECT symbol_code, price_date, created_at, rsi_14, macd, macd_signal, bb_position, target_next_day_up
FROM features WHERE created_at > TIMESTAMP '2019-01-01 00:00:00'
ORDER BY created_at, symbol_code, price_date LIMIT 50000

-- with: build_feature_table
SELECT symbol_code, company_name, price_date, target_next_day_up, rsi_14
FROM latest WHERE lower(sector_name) = lower('technology')
ORDER BY symbol_code

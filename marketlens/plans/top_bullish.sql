-- with: build_feature_table
SELECT CAST(row_number() OVER (ORDER BY coalesce(rsi_14, 0) DESC, symbol_code) AS INTEGER) AS rank,
       symbol_code, company_name, price_date, rsi_14
FROM latest WHERE target_next_day_up = 1
QUALIFY rank <= 8

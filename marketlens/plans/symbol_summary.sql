-- with: build_feature_table
SELECT l.symbol_code, s.company_name, l.sector_name AS sector, s.industry,
       b.close_price AS latest_close, b.price_date AS latest_date, l.target_next_day_up,
       l.rsi_14, l.macd, l.bb_position
FROM latest l
JOIN listed_symbols s ON s.symbol_code = l.symbol_code AND s.is_active
JOIN stored_bars b ON b.symbol_code = l.symbol_code AND b.price_date = l.price_date AND b.is_active
WHERE l.symbol_code = 'QVMX'

-- with: build_feature_table
SELECT b.price_date, b.open_price, b.high_price, b.low_price, b.close_price, b.volume,
       f.daily_return, f.ma_5, f.ma_20, f.ma_50, f.rsi_14, f.macd, f.volatility_20d,
       f.bb_position, f.target_next_day_up
FROM stored_bars b
LEFT JOIN features f ON f.symbol_code = b.symbol_code AND f.price_date = b.price_date
WHERE b.is_active AND b.symbol_code = 'QVMX'
  AND b.price_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
ORDER BY b.price_date

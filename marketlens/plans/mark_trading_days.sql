SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(d AS DATE) IN (SELECT price_date FROM stored_bars WHERE is_active) AS is_trading_day
FROM generate_series(DATE '2021-01-01', DATE '2027-12-31', INTERVAL 1 DAY) g(d)

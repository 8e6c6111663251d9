WITH t AS (SELECT max(price_date) AS today FROM stored_bars WHERE is_active)
SELECT b.price_date, b.symbol_code, s.company_name, d.sector_name, b.open_price, b.high_price,
       b.low_price, b.close_price, b.volume, CASE WHEN close_price = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(close_price * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(close_price * 10000) AS HUGEINT))) // (2 * abs(CAST(round(close_price * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END AS intraday_range_pct
FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
JOIN sector_dim d ON s.sector_id = d.sector_id, t
WHERE b.is_active AND b.symbol_code = 'QVMX'
  AND b.price_date BETWEEN CAST(t.today - INTERVAL 14 DAY AS DATE) AND t.today
ORDER BY b.price_date DESC

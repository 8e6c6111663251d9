SELECT b.symbol_id, b.symbol_code, b.price_date, b.open_price, b.high_price, b.low_price,
       b.close_price, b.volume, s.company_name, d.sector_name, d.sector_code, s.industry,
       CASE WHEN low_price = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(low_price * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(low_price * 10000) AS HUGEINT))) // (2 * abs(CAST(round(low_price * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END AS intraday_range_pct,
       CAST(year(b.price_date) AS INTEGER) AS year_num,
       CAST(quarter(b.price_date) AS INTEGER) AS quarter_num,
       strftime(b.price_date, '%b') AS month_name,
       b.price_date = last_day(b.price_date) AS is_month_end,
       b.price_date = last_day(b.price_date) AND month(b.price_date) % 3 = 0 AS is_quarter_end
FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
JOIN sector_dim d ON s.sector_id = d.sector_id
WHERE b.is_active AND b.price_date BETWEEN DATE '2021-01-01' AND DATE '2027-12-31'

SELECT symbol_code, price_date,
       CASE WHEN close_price = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(close_price * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(close_price * 10000) AS HUGEINT))) // (2 * abs(CAST(round(close_price * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END AS range_pct_close,
       CASE WHEN low_price = 0 THEN NULL ELSE TRY_CAST(CAST((sign((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) * sign(CAST(round(low_price * 10000) AS HUGEINT)) * ((2 * abs((CAST(round((high_price - low_price) * 10000) AS HUGEINT) * 1000000)) + abs(CAST(round(low_price * 10000) AS HUGEINT))) // (2 * abs(CAST(round(low_price * 10000) AS HUGEINT))))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(8,4)) END AS range_pct_low
FROM stored_bars WHERE is_active

WITH r AS (SELECT * FROM stored_bars WHERE is_active
           AND price_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'),
g AS (SELECT symbol_code, count(*) AS bar_count, min(price_date) AS first_date,
             max(price_date) AS last_date, arg_max(close_price, price_date) AS latest_close,
             arg_min(close_price, price_date) AS first_close FROM r GROUP BY symbol_code)
SELECT symbol_code, bar_count, first_date, last_date, latest_close,
       CASE WHEN bar_count >= 2 THEN CAST(latest_close - first_close AS DECIMAL(13,4)) END AS change,
       CASE WHEN bar_count >= 2 AND first_close <> 0
            THEN CAST(latest_close - first_close AS DOUBLE) * 100 / CAST(first_close AS DOUBLE) END AS change_pct
FROM g

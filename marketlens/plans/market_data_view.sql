WITH t AS (SELECT max(price_date) AS today FROM stored_bars WHERE is_active),
r AS (
  SELECT b.* FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
  JOIN sector_dim d ON s.sector_id = d.sector_id, t
  WHERE b.is_active AND b.symbol_code = upper(trim(' qvmx '))
    AND b.price_date BETWEEN CAST(t.today - INTERVAL 14 DAY AS DATE) AND t.today),
f AS (SELECT count(*) AS n, arg_min(close_price, price_date) AS first_close,
             arg_max(close_price, price_date) AS last_close FROM r),
shown AS (SELECT * FROM r QUALIFY row_number() OVER (ORDER BY price_date DESC) <= 30)
SELECT shown.price_date, shown.open_price, shown.high_price, shown.low_price, shown.close_price,
       shown.volume, f.n AS range_bars,
       CASE WHEN f.n >= 2 THEN CAST(f.last_close - f.first_close AS DECIMAL(13,4)) END AS change,
       CASE WHEN f.n >= 2 AND f.first_close <> 0
            THEN CAST(f.last_close - f.first_close AS DOUBLE) * 100 / CAST(f.first_close AS DOUBLE) END AS change_pct
FROM shown, f
ORDER BY shown.price_date

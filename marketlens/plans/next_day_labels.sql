WITH b AS (
  SELECT symbol_id, symbol_code, price_date, close_price, CAST(close_price AS DOUBLE) AS x
  FROM stored_bars WHERE is_active
)
SELECT symbol_code, price_date,
  CAST(CASE WHEN lead(close_price) OVER (PARTITION BY symbol_code ORDER BY price_date) > close_price
       THEN 1 ELSE 0 END AS INTEGER) AS target_next_day_up
FROM b

SELECT symbol_code, price_date, recency, open_price, high_price, low_price, close_price, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol_code ORDER BY price_date DESC) AS INTEGER) AS recency
  FROM stored_bars WHERE is_active AND price_date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31')
WHERE recency <= 30

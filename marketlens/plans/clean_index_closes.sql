SELECT price_date, close_price, symbol_code FROM index_closes
WHERE price_date IS NOT NULL AND symbol_code IS NOT NULL AND close_price IS NOT NULL AND NOT isnan(close_price)

SELECT symbol_id, symbol_code, open_price, high_price, low_price, close_price, volume
FROM stored_bars WHERE is_active AND price_date = DATE '2020-03-02'

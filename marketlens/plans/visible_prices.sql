SELECT b.price_id, b.symbol_id, b.symbol_code, b.price_date, b.close_price, b.is_active
FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
WHERE s.sector_id IN (SELECT sector_id FROM access_grants WHERE is_active AND revoked_at IS NULL
                      AND lower(login_name) = lower('QUANT_0000000'))

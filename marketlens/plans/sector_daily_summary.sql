SELECT b.price_date, d.sector_name, d.sector_code,
       count(DISTINCT b.symbol_id) AS symbol_count,
       CAST(sum(b.close_price) AS DOUBLE) / count(*) AS avg_close,
       CAST(sum(b.volume) AS BIGINT) AS total_volume,
       min(b.close_price) AS min_close, max(b.close_price) AS max_close,
       CAST(sum(b.close_price) AS DECIMAL(22,4)) AS close_checksum
FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
JOIN sector_dim d ON s.sector_id = d.sector_id
WHERE b.is_active
GROUP BY b.price_date, d.sector_name, d.sector_code

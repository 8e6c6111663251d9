SELECT d.sector_name, d.sector_code,
       count(DISTINCT b.symbol_id) AS symbol_count, count(*) AS bar_count,
       CAST(sum(b.close_price) AS DOUBLE) / count(*) AS avg_close,
       min(b.close_price) AS min_close, max(b.close_price) AS max_close,
       CAST(sum(b.volume) AS BIGINT) AS total_volume
FROM stored_bars b JOIN listed_symbols s ON b.symbol_id = s.symbol_id
JOIN sector_dim d ON s.sector_id = d.sector_id
WHERE b.is_active
GROUP BY d.sector_name, d.sector_code

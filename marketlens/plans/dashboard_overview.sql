-- with: build_feature_table
, listed AS (
  SELECT s.symbol_code, d.sector_name AS sector FROM listed_symbols s JOIN sector_dim d ON s.sector_id = d.sector_id
  WHERE s.is_active AND NOT s.is_benchmark),
board AS (
  SELECT l.* FROM (SELECT symbol_code FROM listed ORDER BY symbol_code LIMIT 20) bs
  JOIN latest l ON l.symbol_code = bs.symbol_code),
c AS (SELECT count(*) FILTER (WHERE target_next_day_up = 1) AS bullish,
             count(*) FILTER (WHERE target_next_day_up = 0) AS bearish, count(*) AS total FROM board),
top AS (SELECT coalesce(list(symbol_code ORDER BY coalesce(rsi_14, 0) DESC, symbol_code), []) AS codes
        FROM board WHERE target_next_day_up = 1)
SELECT bullish, bearish,
       CAST(CASE WHEN total = 0 THEN 0 ELSE (200 * bullish + total) // (2 * total) END AS INTEGER) AS bullish_pct,
       CAST(100 - CASE WHEN total = 0 THEN 0 ELSE (200 * bullish + total) // (2 * total) END AS INTEGER) AS bearish_pct,
       (SELECT count(*) FROM listed) AS total_symbols,
       (SELECT count(DISTINCT sector) FROM listed) AS total_sectors,
       list_slice(top.codes, 1, 8) AS top_bullish
FROM c, top

WITH c AS (
  SELECT 'sector_dim' AS table_name, count(*) AS row_count FROM sector_dim
  UNION ALL SELECT 'listed_symbols', count(*) FROM listed_symbols
  UNION ALL SELECT 'stored_bars', count(*) FROM stored_bars
  UNION ALL SELECT 'index_closes', count(*) FROM index_closes)
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status,
       bool_and(row_count > 0) OVER () AS passed
FROM c

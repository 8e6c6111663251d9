WITH b AS (
  SELECT symbol_id, symbol_code, price_date, CAST(close_price AS DOUBLE) AS x,
         lag(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol_code ORDER BY price_date) AS px
  FROM stored_bars WHERE is_active),
d AS (
  SELECT c.sector_id, c.sector_name, b.price_date, count(CASE WHEN x <> 0 AND px <> 0 THEN 1 END) AS members,
         avg(CASE WHEN x <> 0 AND px <> 0 THEN x / px - 1 END) AS sector_return
  FROM b JOIN listed_symbols s ON b.symbol_id = s.symbol_id AND NOT s.is_benchmark
  JOIN sector_dim c ON s.sector_id = c.sector_id GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY price_date) AS n FROM d)
SELECT sector_id, sector_name, price_date, members, sector_return,
       100 * product(CASE WHEN n = 1 THEN 1 ELSE 1 + coalesce(sector_return, 0) END)
             OVER (PARTITION BY sector_id ORDER BY price_date) AS index_level
FROM f

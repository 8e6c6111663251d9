WITH i AS (
  SELECT symbol_code AS index_code, price_date, max(close_price) AS y FROM index_closes
  WHERE close_price IS NOT NULL AND CAST(close_price AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL),
c AS (SELECT b.symbol_code, i.index_code, b.price_date, CAST(b.close_price AS DOUBLE) AS x, i.y
      FROM stored_bars b JOIN i ON b.price_date = i.price_date WHERE b.is_active),
p AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py
      FROM c WINDOW w AS (PARTITION BY symbol_code, index_code ORDER BY price_date)),
r AS (SELECT *, CASE WHEN px <> 0 AND py <> 0 THEN x / px - 1 END AS rx,
             CASE WHEN px <> 0 AND py <> 0 THEN y / py - 1 END AS ry FROM p)
SELECT symbol_code, index_code, count(*) AS common_dates,
       CASE WHEN count(ry) > 1 AND min(ry) < max(ry) THEN covar_samp(rx, ry) / var_samp(ry) END AS beta,
       CASE WHEN count(ry) > 1 AND min(ry) < max(ry) AND min(rx) < max(rx) THEN corr(rx, ry) END AS correlation,
       arg_max(x, price_date) / nullif(arg_min(x, price_date), 0)
         - arg_max(y, price_date) / nullif(arg_min(y, price_date), 0) AS excess_return
FROM r GROUP BY symbol_code, index_code

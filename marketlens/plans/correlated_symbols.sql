-- with: daily_returns
, r AS (SELECT symbol_code, price_date, x / px - 1 AS y FROM p WHERE px <> 0),
pairs AS (
  SELECT a.symbol_code, b.symbol_code AS peer_code, count(*) AS common_dates, corr(a.y, b.y) AS correlation
  FROM r a JOIN r b ON a.price_date = b.price_date AND a.symbol_code <> b.symbol_code
  GROUP BY ALL HAVING count(*) >= 252 AND min(a.y) < max(a.y) AND min(b.y) < max(b.y)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol_code ORDER BY correlation DESC, peer_code) AS INTEGER) AS peer_rank
  FROM pairs)
SELECT symbol_code, peer_rank, peer_code, common_dates, correlation FROM ranked WHERE peer_rank <= 10

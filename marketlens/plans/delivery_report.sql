-- with: stage_landed_prices
, seen AS (
  SELECT *, lag(close_price) OVER w AS pc, lag(volume) OVER w AS pv, lag(landing_id) OVER w AS pid
  FROM valid WINDOW w AS (PARTITION BY symbol_code, price_date ORDER BY landed_at, landing_id)),
b AS (SELECT batch_id, min(landed_at) AS first_landed_at, count(*) AS landed_rows FROM bar_landing GROUP BY batch_id),
n AS (SELECT *, lag(batch_id) OVER (ORDER BY first_landed_at, batch_id) AS before FROM b)
SELECT n.batch_id, n.first_landed_at, n.landed_rows,
       n.landed_rows - (SELECT count(*) FROM seen s WHERE s.batch_id = n.batch_id) AS rejected_rows,
       (SELECT count(*) FROM seen s WHERE s.batch_id = n.batch_id AND pid IS NULL) AS new_bars,
       (SELECT count(*) FROM seen s WHERE s.batch_id = n.batch_id AND (close_price <> pc OR volume <> pv)) AS corrected_bars,
       (SELECT count(*) FROM seen s WHERE s.batch_id = n.batch_id AND close_price = pc AND volume = pv) AS repeated_bars,
       (SELECT max(price_date) FROM seen s WHERE s.batch_id = n.batch_id) AS latest_date,
       list_sort(coalesce((SELECT list(DISTINCT s.symbol_code) FROM seen s
                           WHERE s.batch_id = n.before
                             AND s.symbol_code IN (SELECT symbol_code FROM listed_symbols WHERE is_active)
                             AND NOT EXISTS (SELECT 1 FROM seen o WHERE o.batch_id = n.batch_id AND o.symbol_code = s.symbol_code)),
                          CAST([] AS VARCHAR[]))) AS silent_symbols
FROM n

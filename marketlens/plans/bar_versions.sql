-- with: stage_landed_prices
, seen AS (
  SELECT *, lag(close_price) OVER w AS pc, lag(volume) OVER w AS pv, lag(landing_id) OVER w AS pid
  FROM valid WINDOW w AS (PARTITION BY symbol_code, price_date ORDER BY landed_at, landing_id)),
starts AS (SELECT * FROM seen WHERE pid IS NULL OR close_price <> pc OR volume <> pv)
SELECT symbol_code, price_date, row_number() OVER w AS version, open_price, high_price, low_price, close_price,
       volume, batch_id, landed_at AS known_from, lead(landed_at) OVER w AS known_to
FROM starts WINDOW w AS (PARTITION BY symbol_code, price_date ORDER BY landed_at, landing_id)

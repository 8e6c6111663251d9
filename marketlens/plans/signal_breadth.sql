-- with: build_feature_table
, c AS (SELECT count(*) FILTER (WHERE target_next_day_up = 1) AS bullish,
              count(*) FILTER (WHERE target_next_day_up = 0) AS bearish,
              count(*) AS total FROM latest)
SELECT bullish, bearish, total,
       CAST(CASE WHEN total = 0 THEN 0 ELSE (200 * bullish + total) // (2 * total) END AS INTEGER) AS bullish_pct,
       CAST(100 - CASE WHEN total = 0 THEN 0 ELSE (200 * bullish + total) // (2 * total) END AS INTEGER) AS bearish_pct
FROM c

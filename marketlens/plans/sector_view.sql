-- with: build_feature_table
, s AS (SELECT * FROM latest WHERE lower(sector_name) = lower('technology'))
SELECT symbol_code, company_name, price_date, target_next_day_up,
       CASE WHEN target_next_day_up = 1 THEN 'BUY' ELSE 'SELL' END AS signal, rsi_14,
       count(*) FILTER (WHERE target_next_day_up = 1) OVER () AS sector_bullish,
       count(*) FILTER (WHERE target_next_day_up = 0) OVER () AS sector_bearish
FROM s

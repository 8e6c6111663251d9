-- with: build_feature_table
SELECT sector_name, count(*) FILTER (WHERE target_next_day_up = 1) AS bullish,
       count(*) FILTER (WHERE target_next_day_up = 0) AS bearish
FROM latest GROUP BY sector_name

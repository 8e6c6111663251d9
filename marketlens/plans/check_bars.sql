SELECT price_id, len(r) = 0 AS passed, r AS failed_rules FROM (
  SELECT price_id, list_sort(list_filter([
    CASE WHEN high_price < close_price THEN 'high_below_close' END,
    CASE WHEN high_price < open_price THEN 'high_below_open' END,
    CASE WHEN low_price > close_price THEN 'low_above_close' END,
    CASE WHEN low_price > open_price THEN 'low_above_open' END,
    CASE WHEN low_price < 0 THEN 'negative_low' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL)) AS r
  FROM stored_bars)

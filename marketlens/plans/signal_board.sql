-- with: build_feature_table
, board_symbols AS (
  SELECT s.symbol_code FROM listed_symbols s JOIN sector_dim d ON s.sector_id = d.sector_id
  WHERE s.is_active AND NOT s.is_benchmark ORDER BY s.symbol_code LIMIT 20)
SELECT l.symbol_code, l.company_name, l.price_date, l.rsi_14, l.macd, l.bb_position,
       l.target_next_day_up, CASE WHEN l.target_next_day_up = 1 THEN 'BUY' ELSE 'SELL' END AS signal
FROM board_symbols bs JOIN latest l ON l.symbol_code = bs.symbol_code

WITH ok AS (SELECT * FROM run_events WHERE target_table = 'market.daily_prices'
            AND upper(trim(status)) = 'SUCCESS'),
last AS (SELECT (SELECT batch_id FROM ok ORDER BY completed_at DESC NULLS LAST, log_id DESC LIMIT 1) AS batch_id)
SELECT last.batch_id,
       (SELECT max(created_at) FROM stored_bars b WHERE b.is_active AND b.batch_id = last.batch_id) AS watermark
FROM last

-- with: build_feature_table
SELECT symbol_code, price_date,
       CASE WHEN rsi_14 IS NULL THEN NULL
            WHEN macd > macd_signal AND rsi_14 <= 70 THEN 'BUY' ELSE 'SELL' END AS rule_signal
FROM features

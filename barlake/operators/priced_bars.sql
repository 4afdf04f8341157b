-- The best bars that have a symbol, a date and a positive close.
SELECT * FROM ({{best_bars}}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0

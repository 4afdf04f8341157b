-- The features of the bars that have a symbol and a date.
SELECT * FROM ({{market_features}}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL

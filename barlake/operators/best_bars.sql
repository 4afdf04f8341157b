WITH deliveries AS (SELECT *, date AS trade_date FROM market_data_raw)
{{best_of_deliveries}}

SELECT * FROM ({{feature_history}}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)

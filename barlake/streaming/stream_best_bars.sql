SELECT symbol, date AS trade_date, close, volume, ingestion_timestamp,
       count(*) OVER (PARTITION BY symbol, date) AS deliveries
FROM market_data_raw
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {{preference_order}}) = 1

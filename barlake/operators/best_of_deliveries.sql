-- The best row per symbol and trade date of the relation `deliveries`.
SELECT symbol, trade_date, close, volume, ingestion_timestamp
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {{preference_order}}) = 1

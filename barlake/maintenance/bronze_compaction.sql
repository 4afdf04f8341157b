SELECT symbol, date, adj_close, close, high, low, open, volume,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested,
       count(*) AS copies
FROM market_data_raw
GROUP BY ALL

-- A pair of day and symbol stands in for the symbol, so that each day has histories of its own.
WITH deliveries AS (
    SELECT {'day': days.ingestion_date, 'name': symbol} AS symbol, date AS trade_date,
           close, volume, ingestion_timestamp
    FROM market_data_raw AS bronze
    JOIN (SELECT DISTINCT ingestion_date FROM market_data_raw) AS days
        ON bronze.ingestion_date <= days.ingestion_date
)
SELECT history.day AS ingestion_date, history.name AS symbol, * EXCLUDE (history, ingestion_date)
FROM (SELECT * RENAME (symbol AS history) FROM ({{snapshot_of_deliveries}}))

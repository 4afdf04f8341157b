WITH offers AS (
    SELECT symbol, date AS trade_date, close, volume, ingestion_timestamp,
           row_number() OVER (PARTITION BY symbol, date ORDER BY {{preference_order}}) AS standing
    FROM market_data_raw
    WHERE symbol IS NOT NULL AND date IS NOT NULL
), winners AS (
    -- The rows that were the best so far when they arrived.
    SELECT * FROM offers
    QUALIFY standing = min(standing)
        OVER (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp)
), changes AS (
    SELECT * FROM winners
    WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER bar = 1 OR close IS DISTINCT FROM lag(close) OVER bar
         OR volume IS DISTINCT FROM lag(volume) OVER bar
)
SELECT symbol, trade_date, (row_number() OVER bar)::INT AS version, close, volume,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp)

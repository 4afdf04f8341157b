-- The highest positive close of each bar in each run.
SELECT symbol, date AS trade_date, ingestion_timestamp, max(close) AS close
FROM market_data_raw
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0
GROUP BY ALL

SELECT symbol, date AS trade_date, open, high, low, close, adj_close, volume::DOUBLE AS volume,
       NULL::DOUBLE AS dividends, ingestion_timestamp, ingestion_date
FROM market_data_raw
UNION ALL
SELECT symbol, make_timestamp(epoch_us(date))::DATE, open, high, low, close, NULL, volume,
       dividends, ingestion_timestamp, ingestion_date
FROM market_data_legacy

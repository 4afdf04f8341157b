WITH runs AS (
    SELECT ingestion_timestamp, count(*) AS rows_ingested,
           count(DISTINCT symbol) AS assets_processed,
           count(*) - count(symbol) AS null_symbol, count(*) - count(date) AS null_trade_date,
           count(*) - count(close) AS null_close, count(*) - count(volume) AS null_volume,
           count(*) - count(DISTINCT (symbol, date)) AS duplicated_trade_records,
           min(date) AS min_trade_date, max(date) AS max_trade_date
    FROM market_data_raw
    GROUP BY ALL
)
SELECT ingestion_timestamp,
       if(null_symbol + null_trade_date + null_close + null_volume + duplicated_trade_records = 0,
          'SUCCESS', 'WARNING') AS status,
       * EXCLUDE (ingestion_timestamp),
       strftime(make_timestamp(epoch_us(ingestion_timestamp)),
                'bronze/validation/ingestion_date=%Y-%m-%d/ingestion_report_%Y%m%d_%H%M%S.json')
           AS report_path
FROM runs

-- The report without its duration, which is measured.
WITH deliveries AS ({{bronze_union_by_name}}),
history AS ({{best_of_deliveries}}),
figures AS (
    SELECT count(*) AS rows_processed,
           (SELECT count(DISTINCT symbol) FROM deliveries) AS expected_assets,
           count(DISTINCT symbol) AS assets_processed,
           (SELECT coalesce(list(symbol ORDER BY symbol), [])
            FROM (SELECT symbol FROM deliveries EXCEPT SELECT symbol FROM history))
           AS missing_assets,
           (SELECT count(*) FROM ({{snapshot_of_deliveries}})) AS snapshot_rows,
           count(*) - count(symbol) AS null_symbol,
           count(*) - count(trade_date) AS null_trade_date,
           count(*) - count(close) AS null_close,
           count(*) - count(volume) AS null_volume,
           count(*) - count(DISTINCT (symbol, trade_date)) AS duplicated_trade_records,
           min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date
    FROM history
)
SELECT if(len(missing_assets) + null_symbol + null_trade_date + null_close + null_volume
          + duplicated_trade_records = 0 AND snapshot_rows = assets_processed,
          'SUCCESS', 'WARNING') AS status, *
FROM figures

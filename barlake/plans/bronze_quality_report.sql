-- The report without its duration, which is measured.
WITH landed AS ({{bronze_ingest}}),
headers AS (
    SELECT list_filter(['date', 'close', 'volume'],
               lambda c: NOT list_contains(coalesce(seen, []), c)) AS missing_columns
    FROM (SELECT flatten(list(column_names)) AS seen
          FROM ({{download_lines}}) WHERE outcome = 'LOADED')
), figures AS (
    SELECT count(*) AS rows_ingested,
           (SELECT count(*) FROM watchlist) AS expected_assets,
           count(DISTINCT symbol) AS assets_processed,
           (SELECT coalesce(list(symbol ORDER BY symbol), [])
            FROM watchlist ANTI JOIN landed USING (symbol)) AS missing_assets,
           count(*) - count(symbol) AS null_symbol,
           count(*) - count(date) AS null_trade_date,
           count(*) - count(close) AS null_close,
           count(*) - count(volume) AS null_volume,
           count(*) - count(DISTINCT (symbol, date)) AS duplicated_trade_records,
           min(date) AS min_trade_date, max(date) AS max_trade_date
    FROM landed
)
SELECT CASE WHEN len(missing_columns) > 0 THEN 'FAILED'
            WHEN len(missing_assets) + null_symbol + null_trade_date + null_close + null_volume
                 + duplicated_trade_records > 0 THEN 'WARNING'
            ELSE 'SUCCESS' END AS status,
       figures.* EXCLUDE (min_trade_date, max_trade_date),
       missing_columns, min_trade_date, max_trade_date
FROM headers LEFT JOIN figures ON len(missing_columns) = 0

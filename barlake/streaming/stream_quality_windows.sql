SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(*) - count(symbol) AS null_symbol, count(*) - count(date) AS null_trade_date,
       count(*) - count(close) AS null_close, count(*) - count(volume) AS null_volume,
       count(*) FILTER (symbol IS NULL OR date IS NULL OR close IS NULL OR volume IS NULL)
           AS bad_rows,
       if(bad_rows > 0, 'WARNING', 'SUCCESS') AS status
FROM (
    SELECT *,
           to_timestamp(900 * (floor(epoch_us(ingestion_timestamp) / 900e6) - unnest([0, 1, 2, 3])))
               AS window_start
    FROM market_data_raw
)
GROUP BY window_start

WITH raw AS (SELECT * FROM ({{best_bars}}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
legacy AS (
    WITH deliveries AS (
        SELECT *, make_timestamp(epoch_us(date))::DATE AS trade_date
        FROM market_data_legacy
        WHERE symbol IS NOT NULL AND date IS NOT NULL
    )
    {{best_of_deliveries}}
)
SELECT symbol,
       count(*) FILTER (raw.symbol = legacy.symbol) AS matched,
       count(*) FILTER (legacy.symbol IS NULL) AS only_raw,
       count(*) FILTER (raw.symbol IS NULL) AS only_legacy,
       count(*) FILTER (raw.symbol = legacy.symbol AND raw.close IS DISTINCT FROM legacy.close)
           AS close_differs,
       count(*) FILTER (raw.symbol = legacy.symbol AND (raw.volume IS DISTINCT FROM legacy.volume
                        OR raw.volume <> try_cast(legacy.volume AS HUGEINT))) AS volume_differs,
       max(abs(raw.close - legacy.close)) AS max_close_gap
FROM raw FULL JOIN legacy USING (symbol, trade_date)
GROUP BY symbol

WITH deliveries AS (
    SELECT symbol, ingestion_timestamp AS moment, count(*) AS delivered,
           lag(moment) OVER (PARTITION BY symbol ORDER BY moment) AS previous,
           coalesce(epoch_us(moment) - epoch_us(previous) > 36 * 3600e6, true) AS begins
    FROM market_data_raw
    WHERE symbol IS NOT NULL
    GROUP BY symbol, moment
)
SELECT symbol, spell_start, max(moment) AS spell_end, sum(delivered)::BIGINT AS row_count
FROM (
    SELECT *, max(moment) FILTER (begins) OVER (PARTITION BY symbol ORDER BY moment) AS spell_start
    FROM deliveries
)
GROUP BY ALL

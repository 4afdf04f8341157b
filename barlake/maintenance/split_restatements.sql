WITH closes AS ({{closes_per_run}}),
last_deliveries AS (
    SELECT symbol, trade_date, max(ingestion_timestamp) AS last_delivery FROM closes GROUP BY ALL
), runs AS (
    SELECT symbol, ingestion_timestamp, count(ratio) AS compared_bars, median(ratio) AS factor
    FROM (
        SELECT *, lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp)
                  / close AS ratio
        FROM closes
    )
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM last_deliveries AS bar
           WHERE bar.symbol = runs.symbol AND last_delivery < ingestion_timestamp) AS stale_bars
FROM runs
WHERE compared_bars >= 3 AND (factor >= 1.4 OR factor <= 0.7)

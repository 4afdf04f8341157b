WITH snapshots AS ({{silver_after_run}}),
alerts AS (
    SELECT symbol, trade_date, count(*) AS raised FROM ({{raised_by_snapshots}}) GROUP BY ALL
)
SELECT ranking.*, coalesce(raised, 0) AS alert_count
FROM ({{ranking_of_snapshots}}) AS ranking
LEFT JOIN alerts ON ranking.symbol IS NOT DISTINCT FROM alerts.symbol
                AND ranking.trade_date IS NOT DISTINCT FROM alerts.trade_date

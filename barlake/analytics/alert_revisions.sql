WITH first_snapshots AS (
    SELECT DISTINCT ON (symbol, trade_date) * RENAME (ingestion_date AS published_on)
    FROM ({{snapshot_backfill}})
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ORDER BY published_on
), published AS (
    WITH snapshots AS (SELECT * FROM first_snapshots)
    {{raised_by_snapshots}}
), today AS (
    WITH snapshots AS (
        SELECT history.*, published_on
        FROM ({{feature_history}}) AS history JOIN first_snapshots USING (symbol, trade_date)
    )
    {{raised_by_snapshots}}
)
SELECT symbol, trade_date, published_on, alert_type,
       published.severity AS published_severity, today.severity AS final_severity,
       CASE WHEN today.severity IS NULL THEN 'WITHDRAWN'
            WHEN published.severity IS NULL THEN 'MISSED'
            WHEN published.severity = today.severity THEN 'CONFIRMED'
            ELSE 'REGRADED' END AS verdict
FROM published FULL JOIN today USING (symbol, trade_date, published_on, alert_type)

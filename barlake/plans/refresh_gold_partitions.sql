SELECT table_name, ingestion_date,
       count(*) FILTER (ingestion_date < DATE '2025-04-01') AS rows_before, count(*) AS rows_after
FROM (
    SELECT 'asset_ranking' AS table_name, ingestion_date FROM snapshot_archive
    UNION ALL
    SELECT 'market_alerts', ingestion_date FROM ({{archive_alerts}})
)
GROUP BY ALL

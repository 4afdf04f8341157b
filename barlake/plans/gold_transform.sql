SELECT *, DATE '2026-06-30' AS ingestion_date
FROM (
    SELECT 'asset_ranking' AS dataset, * FROM ({{asset_ranking}})
    UNION ALL BY NAME
    SELECT 'market_alerts' AS dataset, * FROM ({{market_alerts}})
)

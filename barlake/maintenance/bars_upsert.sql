WITH stored AS (
    WITH deliveries AS (
        SELECT *, date AS trade_date FROM market_data_raw WHERE ingestion_date <= DATE '2026-06-22'
    )
    {{best_of_deliveries}}
)
SELECT best.*,
       CASE WHEN stored.ingestion_timestamp IS NULL THEN 'INSERTED'
            WHEN best.close IS DISTINCT FROM stored.close
              OR best.volume IS DISTINCT FROM stored.volume THEN 'UPDATED'
            WHEN best.ingestion_timestamp <> stored.ingestion_timestamp THEN 'CONFIRMED'
            ELSE 'KEPT' END AS merge_action
FROM ({{best_bars}}) AS best
LEFT JOIN stored ON best.symbol IS NOT DISTINCT FROM stored.symbol
                AND best.trade_date IS NOT DISTINCT FROM stored.trade_date

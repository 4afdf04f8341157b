SELECT * EXCLUDE (download_id, fetched_at),
       TIMESTAMPTZ '2026-06-30 23:00:00+00' AS ingestion_timestamp,
       DATE '2026-06-30' AS ingestion_date
FROM ({{download_prices}})

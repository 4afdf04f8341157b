SELECT * EXCLUDE (fetched_at), fetched_at AS ingestion_timestamp,
       make_timestamp(epoch_us(fetched_at))::DATE AS ingestion_date
FROM ({{download_prices}})

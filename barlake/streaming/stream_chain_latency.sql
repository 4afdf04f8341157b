WITH finished AS (SELECT * FROM ({{report_history}}) WHERE run_status = 'SUCCESS')
SELECT bronze.report_path, bronze.feed_id, bronze.started_at,
       min(gold.started_at) AS gold_started_at,
       (epoch_us(gold_started_at) - epoch_us(bronze.started_at)) // 1000000 AS latency_seconds
FROM finished AS bronze
LEFT JOIN finished AS gold
    ON gold.layer = 'gold' AND gold.feed_id = bronze.feed_id
   AND gold.started_at BETWEEN bronze.started_at AND bronze.started_at + INTERVAL 60 MINUTES
WHERE bronze.layer = 'bronze'
GROUP BY bronze.report_path, bronze.feed_id, bronze.started_at

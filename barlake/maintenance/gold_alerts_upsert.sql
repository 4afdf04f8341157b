WITH seen AS (
    SELECT symbol, trade_date, max(ingestion_date) AS last_seen FROM snapshot_archive GROUP BY ALL
)
SELECT symbol, trade_date, alert_type,
       first(severity
             ORDER BY ingestion_date DESC, list_position(['HIGH', 'MEDIUM', 'LOW'], severity))
           AS severity,
       min(ingestion_date) AS first_raised, max(ingestion_date) AS last_raised,
       count(DISTINCT ingestion_date) AS days_raised, max(last_seen) > last_raised AS withdrawn
FROM ({{archive_alerts}}) JOIN seen USING (symbol, trade_date)
GROUP BY symbol, trade_date, alert_type

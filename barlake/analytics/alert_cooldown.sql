WITH RECURSIVE raised AS (
    SELECT DISTINCT symbol, alert_type, trade_date
    FROM ({{archive_alerts}})
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
), notified AS (
    SELECT symbol, alert_type, min(trade_date) AS notified_on, 1 AS notification_number
    FROM raised
    GROUP BY ALL
    UNION ALL
    SELECT symbol, alert_type, min(trade_date), notification_number + 1
    FROM notified JOIN raised USING (symbol, alert_type)
    WHERE trade_date >= notified_on + 7
    GROUP BY ALL
)
SELECT n.symbol, n.alert_type, notified_on AS trade_date, notification_number,
       count(*) - 1 AS suppressed
FROM raised AS r
ASOF JOIN notified AS n
    ON r.symbol = n.symbol AND r.alert_type = n.alert_type AND r.trade_date >= n.notified_on
GROUP BY ALL

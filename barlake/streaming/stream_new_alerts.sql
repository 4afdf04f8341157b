SELECT DISTINCT symbol, trade_date, alert_type, severity FROM ({{archive_alerts}})

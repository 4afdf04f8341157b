SELECT grouping(trade_month, market, alert_type, severity)::INT AS rolled_up,
       trade_month, market, alert_type, severity, count(*) AS alert_rows,
       count(DISTINCT (symbol, trade_date, alert_type)) AS distinct_alerts,
       count(DISTINCT symbol) AS assets
FROM (
    SELECT *, date_trunc('month', trade_date)::DATE AS trade_month
    FROM ({{archive_alerts}}) LEFT JOIN watchlist USING (symbol)
)
GROUP BY CUBE (trade_month, market, alert_type, severity)
HAVING count(*) > 0

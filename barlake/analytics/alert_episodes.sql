WITH snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_number,
           count(*) OVER (PARTITION BY symbol) AS bar_count
    FROM ({{feature_history}})
), marked AS (
    SELECT *, bar_number - 1 IS DISTINCT FROM
              lag(bar_number) OVER (PARTITION BY symbol, alert_type ORDER BY trade_date) AS begins
    FROM ({{raised_by_snapshots}})
)
SELECT symbol, alert_type, start_date, max(trade_date) AS end_date, count(*) AS bars,
       CASE alert_type WHEN 'HIGH_VOLATILITY' THEN max(volatility_7d)
                       WHEN 'STRONG_NEGATIVE_RETURN' THEN min(return_30d)
                       ELSE max(return_30d) END AS peak_value,
       bool_or(bar_number = bar_count) AS is_open
FROM (
    SELECT *, max(trade_date) FILTER (begins)
                  OVER (PARTITION BY symbol, alert_type ORDER BY trade_date) AS start_date
    FROM marked
)
GROUP BY symbol, alert_type, start_date

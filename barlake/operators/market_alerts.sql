WITH alerts AS (
    SELECT *, list_transform([volatility_7d, return_30d], lambda x: coalesce(
        regexp_replace(printf('%.2f', round(x * 100 * 100) / 100 + 0.0), '0$', ''), '')) AS texts
    FROM ({{archive_alerts}})
)
SELECT symbol, trade_date, volatility_7d, return_30d, alert_type,
       CASE alert_type
           WHEN 'HIGH_VOLATILITY' THEN format(
               'Volatilidade de 7 dias em {}%, com retorno de 30 dias de {}%', texts[1], texts[2])
           WHEN 'STRONG_NEGATIVE_RETURN' THEN format(
               'Retorno de 30 dias de {}%, indicando queda relevante', texts[2])
           ELSE format('Retorno de 30 dias de {}%, indicando alta relevante', texts[2])
       END AS alert_description,
       severity
FROM alerts

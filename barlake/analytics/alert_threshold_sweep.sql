WITH thresholds AS (
    SELECT unnest(['HIGH_VOLATILITY', 'STRONG_NEGATIVE_RETURN', 'STRONG_POSITIVE_RETURN'])
               AS alert_type,
           range::INT AS threshold_pct
    FROM range(1, 31)
), measures AS (
    SELECT symbol, trade_date,
           unnest(['HIGH_VOLATILITY', 'STRONG_NEGATIVE_RETURN', 'STRONG_POSITIVE_RETURN']) AS rule,
           unnest([volatility_7d, -return_30d, return_30d]) AS measure
    FROM snapshot_archive
)
SELECT alert_type, threshold_pct, count(measure) AS alert_rows,
       count(DISTINCT (symbol, trade_date)) FILTER (measure IS NOT NULL) AS distinct_alerts,
       count(DISTINCT symbol) AS assets
FROM thresholds LEFT JOIN measures ON rule = alert_type AND measure > threshold_pct::DOUBLE / 100
GROUP BY ALL

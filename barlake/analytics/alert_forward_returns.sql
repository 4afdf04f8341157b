WITH snapshots AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY trade_date) AS later,
           CASE WHEN close > 0 AND later > 0 THEN later / close - 1 END AS outcome
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon FROM ({{feature_history}}))
)
SELECT alert_type, severity, horizon, count(*) AS alerts, median(outcome) AS median_return,
       median(abs(outcome)) AS median_abs_return, avg((outcome > 0)::INT) AS share_positive
FROM ({{raised_by_snapshots}})
WHERE outcome IS NOT NULL
GROUP BY ALL

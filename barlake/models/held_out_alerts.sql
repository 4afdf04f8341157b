-- The quiet bars that get an alert probability, and whether an alert followed within five bars.
SELECT symbol, trade_date, volatility_7d,
       if(count(*) OVER next_5 = 5, max(alerts::INT) OVER next_5, NULL) AS label
FROM (
    SELECT *, coalesce(volatility_7d > 0.03 OR abs(return_30d) > 0.10, false) AS alerts
    FROM ({{feature_history}})
)
WINDOW next_5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
QUALIFY trade_date >= DATE '2026-04-01' AND volatility_7d IS NOT NULL AND NOT alerts

-- Each row of the relation `snapshots`, once per alert rule that it meets.
SELECT *, 'HIGH_VOLATILITY' AS alert_type,
       ['LOW', 'MEDIUM', 'HIGH'][1 + (volatility_7d > 0.07)::INT + (volatility_7d > 0.10)::INT]
           AS severity
FROM snapshots
WHERE volatility_7d > 0.03
UNION ALL
SELECT *, if(return_30d < 0, 'STRONG_NEGATIVE_RETURN', 'STRONG_POSITIVE_RETURN'),
       if(abs(return_30d) >= 0.20, 'HIGH', 'MEDIUM')
FROM snapshots
WHERE abs(return_30d) > 0.10

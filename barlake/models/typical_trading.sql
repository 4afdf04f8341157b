-- The medians that assets are clustered by.
SELECT symbol, median(volatility_7d) AS median_volatility, median(return_30d) AS median_return,
       median(volume::DOUBLE) AS median_volume
FROM ({{feature_history}})
WHERE volatility_7d IS NOT NULL AND return_30d IS NOT NULL AND volume >= 0
GROUP BY symbol

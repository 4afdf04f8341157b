-- The trend signal and the score of a feature row.
CASE WHEN sma_7 > sma_30 THEN 1 ELSE 0 END AS trend_signal,
coalesce(return_30d, 0) - coalesce(volatility_7d, 0) + trend_signal AS score_final

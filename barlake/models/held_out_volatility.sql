-- The bars that get a volatility forecast, with the volatility that actually followed.
SELECT symbol, trade_date, volatility_7d,
       lead(volatility_7d, 7) OVER (PARTITION BY symbol ORDER BY trade_date) AS actual
FROM ({{feature_history}})
QUALIFY trade_date >= DATE '2026-04-01' AND volatility_7d IS NOT NULL

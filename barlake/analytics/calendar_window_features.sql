WITH features AS ({{feature_history}}),
bases AS (
    SELECT symbol, trade_date AS base_date, close AS base FROM features WHERE close IS NOT NULL
)
SELECT f.symbol, trade_date, close, avg(close) OVER last_week AS sma_7_days,
       avg(close) OVER last_month AS sma_30_days,
       stddev_samp(return_1d) OVER last_week AS volatility_7_days,
       base_date, close / nullif(base, 0) - 1 AS return_30_days
FROM features AS f ASOF LEFT JOIN bases ON f.symbol = bases.symbol AND trade_date - 30 >= base_date
WINDOW last_week AS (PARTITION BY f.symbol ORDER BY trade_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_month AS (PARTITION BY f.symbol ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)

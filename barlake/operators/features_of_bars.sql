-- The features of every row of the relation `bars`.
SELECT symbol, trade_date, close, volume, return_1d, return_30d,
       greatest(min(close) OVER last_7, least(avg(close) OVER last_7, max(close) OVER last_7))
           AS sma_7,
       greatest(min(close) OVER last_30, least(avg(close) OVER last_30, max(close) OVER last_30))
           AS sma_30,
       stddev_samp(return_1d) OVER last_7 AS volatility_7d
FROM (
    SELECT *,
           close / nullif(lag(close) OVER history, 0) - 1 AS return_1d,
           close / nullif(lag(close, 30) OVER history, 0) - 1 AS return_30d
    FROM bars
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date NULLS LAST)
)
WINDOW last_7 AS (PARTITION BY symbol ORDER BY trade_date NULLS LAST ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY symbol ORDER BY trade_date NULLS LAST ROWS 29 PRECEDING)

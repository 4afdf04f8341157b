WITH bars AS (
    SELECT symbol, trade_date, close, return_1d, unnest([5, 20, 60, 200]) AS window_rows
    FROM ({{feature_history}})
)
SELECT symbol, trade_date, window_rows,
       close / nullif(lag(close, window_rows) OVER recent, 0) - 1 AS window_return,
       avg(close) OVER recent AS sma, stddev_samp(return_1d) OVER recent AS volatility
FROM bars
WINDOW recent AS (
    PARTITION BY symbol, window_rows ORDER BY trade_date ROWS window_rows - 1 PRECEDING
)

SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(close ORDER BY trade_date) AS last_close,
       last_close / first(close ORDER BY trade_date) - 1 AS total_return,
       stddev_samp(daily_return) AS daily_volatility, max(drawdown) AS max_drawdown,
       first(trade_date ORDER BY drawdown DESC, trade_date) AS trough_date,
       median(volume::DOUBLE) AS median_volume
FROM (
    SELECT *, close / lag(close) OVER history - 1 AS daily_return,
           1 - close / max(close) OVER history AS drawdown
    FROM ({{priced_bars}})
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
GROUP BY symbol

WITH closes AS ({{closes_per_run}}),
steps AS (
    SELECT symbol, trade_date, close, lag(trade_date) OVER history AS earlier_date,
           close / lag(close) OVER history - 1 AS own_return
    FROM ({{priced_bars}})
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), shared AS (
    SELECT steps.symbol, steps.trade_date,
           arg_max(later.close / earlier.close - 1, later.ingestion_timestamp) AS shared_return
    FROM steps
    JOIN closes AS later USING (symbol, trade_date)
    JOIN closes AS earlier ON earlier.symbol = steps.symbol AND earlier.trade_date = earlier_date
                          AND earlier.ingestion_timestamp = later.ingestion_timestamp
    GROUP BY ALL
)
SELECT symbol, trade_date, close, coalesce(shared_return, own_return) AS linked_return,
       first(close) OVER backwards / coalesce(product(1 + linked_return) OVER (
           backwards ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adjusted_close
FROM steps LEFT JOIN shared USING (symbol, trade_date)
WINDOW backwards AS (PARTITION BY symbol ORDER BY trade_date DESC)

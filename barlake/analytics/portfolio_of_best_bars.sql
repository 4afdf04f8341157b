-- The portfolio on the best bars as delivered, before any repair.
WITH bars AS (
    SELECT DISTINCT priced.* FROM ({{priced_bars}}) AS priced
    JOIN watchlist USING (symbol) JOIN market_sessions USING (market)
    WHERE trade_date = session_date
), scored AS (
    SELECT *, {{score_columns}},
           lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 AS next_return
    FROM ({{features_of_bars}})
), held AS (
    SELECT market, trade_date, symbol, coalesce(next_return, 0) AS earned
    FROM scored JOIN watchlist USING (symbol)
    WHERE close > 0 AND return_30d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, trade_date ORDER BY {{score_order}}) <= 20
), days AS (
    SELECT market, trade_date, list(symbol) AS symbols, avg(earned) AS gross_return,
           lag(list(symbol), 1, []) OVER (PARTITION BY market ORDER BY trade_date) AS before
    FROM held
    GROUP BY market, trade_date
)
SELECT market, trade_date, len(symbols) AS holdings,
       1 - len(list_intersect(symbols, before)) / holdings AS turnover, gross_return,
       gross_return - 0.002 * turnover AS net_return,
       100 * product(1 + net_return) OVER (PARTITION BY market ORDER BY trade_date) AS equity
FROM days

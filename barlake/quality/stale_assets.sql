WITH bars AS (SELECT * FROM ({{best_bars}}) WHERE trade_date IS NOT NULL AND close IS NOT NULL),
latest AS (
    SELECT symbol, max(trade_date) AS last_trade_date, count(*) FILTER (is_flat) AS flat_bars
    FROM (
        SELECT *, min(close) OVER newer = max(close) OVER newer AS is_flat
        FROM bars
        WINDOW newer AS (PARTITION BY symbol ORDER BY trade_date DESC)
    )
    GROUP BY symbol
), listed AS (
    SELECT symbol, last_trade_date,
           CASE WHEN last_trade_date IS NOT NULL THEN (
               SELECT count(DISTINCT session_date) FROM market_sessions AS s
               WHERE s.market = watchlist.market AND session_date > last_trade_date
                 AND session_date <= (SELECT max(date) FROM market_data_raw)
           ) END AS sessions_behind,
           flat_bars
    FROM watchlist LEFT JOIN latest USING (symbol)
)
SELECT symbol,
       CASE WHEN last_trade_date IS NULL THEN 'NO_DATA' WHEN sessions_behind >= 3 THEN 'STALE'
            WHEN flat_bars >= 7 THEN 'FROZEN' ELSE 'FRESH' END AS status,
       * EXCLUDE (symbol)
FROM listed

WITH bars AS (SELECT * FROM ({{best_bars}}) WHERE trade_date IS NOT NULL AND close IS NOT NULL),
expected AS (
    SELECT DISTINCT symbol, session_date
    FROM watchlist JOIN market_sessions USING (market)
    WHERE session_date <= (SELECT max(date) FROM market_data_raw)
)
SELECT expected.symbol, session_date, trade_date AS source_date, close,
       if(trade_date < session_date, 0, volume) AS volume, trade_date < session_date AS is_filled
FROM expected ASOF JOIN bars ON expected.symbol = bars.symbol AND session_date >= trade_date

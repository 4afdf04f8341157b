WITH present AS (
    SELECT DISTINCT symbol, date FROM market_data_raw WHERE close IS NOT NULL AND date IS NOT NULL
), spans AS (
    SELECT symbol, market, min(date) AS first_date, max(date) AS last_date
    FROM present JOIN watchlist USING (symbol)
    GROUP BY ALL
), expected AS (
    SELECT spans.symbol, spans.market, session_date, present.date,
           count(present.date) OVER (PARTITION BY spans.symbol ORDER BY session_date) AS seen
    FROM spans
    JOIN (SELECT DISTINCT * FROM market_sessions) AS s
        ON s.market = spans.market AND session_date BETWEEN first_date AND last_date
    LEFT JOIN present ON present.symbol = spans.symbol AND present.date = session_date
)
SELECT symbol, market, min(session_date) AS gap_start, max(session_date) AS gap_end,
       count(*) AS missing_sessions
FROM expected
WHERE date IS NULL
GROUP BY symbol, market, seen

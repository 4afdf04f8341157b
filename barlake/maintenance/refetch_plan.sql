WITH bars AS (SELECT *, true AS delivered FROM ({{best_of_both_writers}})),
lake AS (SELECT max(trade_date) AS today FROM bars),
starts AS (SELECT symbol, min(trade_date) AS first_date FROM bars GROUP BY symbol),
restated AS (
    SELECT symbol, max(ingestion_timestamp) AS restated_at
    FROM ({{split_restatements}})
    GROUP BY symbol
), due AS (
    SELECT DISTINCT symbol, session_date AS trade_date
    FROM watchlist JOIN market_sessions USING (market) LEFT JOIN starts USING (symbol)
    WHERE session_date BETWEEN coalesce(first_date, (SELECT today - INTERVAL 6 MONTH FROM lake))
                           AND (SELECT today FROM lake)
), labelled AS (
    SELECT symbol, trade_date,
           CASE WHEN delivered IS NULL THEN 'MISSING'
                WHEN close IS NULL OR volume IS NULL THEN 'INCOMPLETE'
                WHEN coalesce(ingestion_timestamp, '-infinity') < restated_at THEN 'RESTATED'
           END AS reason,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
           - row_number() OVER (PARTITION BY symbol, reason ORDER BY trade_date) AS stretch
    FROM due LEFT JOIN bars USING (symbol, trade_date) LEFT JOIN restated USING (symbol)
)
SELECT symbol, reason, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS sessions
FROM labelled
WHERE reason IS NOT NULL
GROUP BY symbol, reason, stretch

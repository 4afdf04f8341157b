WITH spellings AS (
    SELECT symbol, translate(trim(symbol, E' \t\n\r' || chr(160)),
                             'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT symbol FROM market_data_raw UNION SELECT symbol FROM watchlist)
), suggestions AS (
    SELECT plain, min(symbol) AS suggested_symbol
    FROM spellings SEMI JOIN watchlist USING (symbol)
    GROUP BY plain
)
SELECT symbol, suggested_symbol, count(*) AS row_count,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
FROM market_data_raw
ANTI JOIN watchlist USING (symbol)
JOIN spellings USING (symbol)
LEFT JOIN suggestions USING (plain)
GROUP BY ALL

WITH days AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS day_number
    FROM (SELECT DISTINCT ingestion_date FROM market_data_raw)
), delivered AS (
    SELECT DISTINCT symbol, days.* FROM market_data_raw JOIN days USING (ingestion_date)
), expected AS (
    SELECT symbol, market, unnest((SELECT list(days) FROM days), recursive := true) FROM watchlist
)
SELECT e.ingestion_date, e.symbol, e.market, d.ingestion_date AS last_delivered,
       e.day_number - coalesce(d.day_number, 0) AS days_missing
FROM expected AS e
ASOF LEFT JOIN delivered AS d ON e.symbol = d.symbol AND e.day_number >= d.day_number
WHERE days_missing > 0

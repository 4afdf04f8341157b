WITH starts AS (SELECT symbol, min(ingestion_date) AS since FROM market_data_raw GROUP BY symbol),
bars AS (
    SELECT symbol, date, date >= since AS live, count(DISTINCT close) AS closes,
           min(ingestion_date) FILTER (close IS NOT NULL AND volume IS NOT NULL) - date AS delay
    FROM market_data_raw JOIN starts USING (symbol)
    WHERE date IS NOT NULL
    GROUP BY symbol, date, since
)
SELECT date AS trade_date, count(*) FILTER (NOT live) AS backfilled,
       count(*) FILTER (live AND delay <= 0) AS on_time,
       count(*) FILTER (live AND delay > 0) AS late,
       count(*) FILTER (live AND delay IS NULL) AS never_complete,
       count(*) FILTER (closes > 1) AS revised, (max(delay) FILTER (live))::INT AS max_delay_days
FROM bars
GROUP BY date

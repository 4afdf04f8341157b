-- Each symbol's newest feature row, from the relation `deliveries`.
WITH bars AS ({{best_of_deliveries}})
SELECT *, DATE '2026-06-30' AS ingestion_date
FROM ({{features_of_bars}})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST) = 1

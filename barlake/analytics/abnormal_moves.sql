WITH strengths AS (
    SELECT symbol, trade_date,
           CASE WHEN count(return_1d) OVER past >= 20 AND stddev_samp(return_1d) OVER past > 1e-9
                THEN (return_1d - avg(return_1d) OVER past) / stddev_samp(return_1d) OVER past
           END AS of_price,
           CASE WHEN count(volume) OVER past >= 20 AND median(volume::DOUBLE) OVER past > 0
                THEN volume / median(volume::DOUBLE) OVER past
           END AS of_volume
    FROM ({{feature_history}})
    WINDOW past AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, trade_date, 'PRICE' AS kind, of_price AS strength
FROM strengths WHERE abs(of_price) > 4
UNION ALL
SELECT symbol, trade_date, 'VOLUME', of_volume FROM strengths WHERE of_volume > 4

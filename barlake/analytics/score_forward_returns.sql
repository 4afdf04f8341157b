WITH assets AS (
    SELECT trade_date,
           1 + 5 * (row_number() OVER (PARTITION BY trade_date ORDER BY {{score_order}}) - 1)
               // count(*) OVER (PARTITION BY trade_date) AS quintile,
           lead(close, 7) OVER (PARTITION BY symbol ORDER BY trade_date) AS later,
           CASE WHEN close > 0 AND later > 0 THEN later / close - 1 END AS outcome
    FROM (SELECT *, {{score_columns}} FROM ({{feature_history}}))
)
SELECT trade_date, quintile::INT AS quintile, count(*) AS assets, count(outcome) AS evaluated,
       median(outcome) AS median_return, avg((outcome > 0)::INT) AS share_positive
FROM assets
GROUP BY ALL

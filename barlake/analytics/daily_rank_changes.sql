WITH assets AS (
    SELECT * FROM (SELECT *, {{score_columns}} FROM snapshot_archive WHERE symbol IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_date, symbol ORDER BY trade_date DESC NULLS LAST, {{score_order}}
    ) = 1
), ranked AS (
    SELECT ingestion_date, symbol, trade_date, score_final,
           row_number() OVER (PARTITION BY ingestion_date ORDER BY {{score_order}})
               AS rank_position,
           dense_rank() OVER (ORDER BY ingestion_date) AS day_number
    FROM assets
)
SELECT today.* EXCLUDE (day_number), earlier.rank_position AS previous_rank,
       earlier.rank_position - today.rank_position AS rank_change
FROM ranked AS today
LEFT JOIN ranked AS earlier
    ON earlier.symbol = today.symbol AND earlier.day_number = today.day_number - 1

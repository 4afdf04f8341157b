WITH newest AS (
    SELECT * FROM (SELECT *, {{score_columns}} FROM snapshot_archive WHERE symbol IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol
        ORDER BY ingestion_date DESC, trade_date DESC NULLS LAST, {{score_order}}) = 1
)
SELECT row_number() OVER (ORDER BY {{score_order}}) AS rank_position,
       symbol, ingestion_date, trade_date, score_final
FROM newest
QUALIFY rank_position <= 20

-- The ranking of the relation `snapshots`.
SELECT symbol, trade_date, close, volume, return_1d, sma_7, sma_30, volatility_7d, return_30d,
       trend_signal, score_final,
       row_number() OVER (
           ORDER BY {{score_order}}, trade_date DESC NULLS LAST, close DESC NULLS LAST,
                    volume DESC NULLS LAST, return_1d DESC NULLS LAST, sma_7 DESC NULLS LAST,
                    sma_30 DESC NULLS LAST
       ) AS rank_position
FROM (SELECT *, {{score_columns}} FROM snapshots)

WITH latest AS (
    SELECT *, {{score_columns}}
    FROM ({{feature_history}})
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
)
SELECT symbol, market, trade_date, close, return_30d, volatility_7d, trend_signal, score_final,
       row_number() OVER (ORDER BY {{score_order}}) AS rank_position,
       row_number() OVER (PARTITION BY market ORDER BY {{score_order}}) AS market_rank
FROM latest LEFT JOIN watchlist USING (symbol)

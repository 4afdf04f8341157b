-- What the score's weights are fitted on: its three terms, and the return of the next seven bars.
SELECT date_trunc('month', known_on)::DATE AS known_in, return_30d, volatility_7d, trend_signal,
       later_close / close - 1 AS target
FROM (
    SELECT *, {{score_columns}},
           lead(close, 7) OVER history AS later_close, lead(trade_date, 7) OVER history AS known_on
    FROM ({{feature_history}})
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
WHERE close > 0 AND later_close > 0
  AND abs(target) <= 1 AND abs(return_30d) <= 1 AND volatility_7d <= 1

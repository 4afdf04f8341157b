WITH flips AS (
    SELECT *, row_number() OVER history AS bar_number
    FROM (SELECT *, {{score_columns}} FROM ({{feature_history}}))
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY bar_number >= 31 AND trend_signal <> lag(trend_signal) OVER history
)
SELECT symbol, trade_date, if(trend_signal = 1, 'UP', 'DOWN') AS direction, close,
       lead(trade_date) OVER in_turn AS next_flip_date,
       lead(bar_number) OVER in_turn - bar_number AS bars_held,
       lead(close) OVER in_turn / nullif(close, 0) - 1 AS held_return
FROM flips
WINDOW in_turn AS (PARTITION BY symbol ORDER BY trade_date)

SELECT symbol, trade_date,
       close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM ({{priced_bars}})
QUALIFY abs(daily_return) <= 0.4

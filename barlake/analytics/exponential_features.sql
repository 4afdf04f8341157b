WITH RECURSIVE bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM ({{priced_bars}})
), smoothed AS (
    SELECT symbol, n, trade_date, close, close AS ema_7, close AS ema_30, NULL::DOUBLE AS variance
    FROM bars
    WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n, bar.trade_date, bar.close,
           2 / 8 * bar.close + (1 - 2 / 8) * ema_7, 2 / 31 * bar.close + (1 - 2 / 31) * ema_30,
           coalesce(0.25 * (bar.close / past.close - 1) ** 2 + 0.75 * variance,
                    (bar.close / past.close - 1) ** 2)
    FROM smoothed AS past JOIN bars AS bar ON bar.symbol = past.symbol AND bar.n = past.n + 1
)
SELECT symbol, trade_date, close, ema_7, ema_30, sqrt(variance) AS ewma_volatility FROM smoothed

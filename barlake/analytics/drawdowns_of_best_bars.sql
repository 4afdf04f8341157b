-- The drawdowns of the best bars as delivered, before any repair.
WITH bars AS ({{priced_bars}}),
peaks AS (
    SELECT symbol, trade_date AS peak_date, close AS peak,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS recovery_date
    FROM (FROM bars QUALIFY close = max(close) OVER (PARTITION BY symbol ORDER BY trade_date))
)
SELECT symbol, peak_date, first(trade_date ORDER BY close, trade_date) AS trough_date,
       1 - min(close) / peak AS depth, count(*) AS bars_below_peak, recovery_date
FROM peaks JOIN bars USING (symbol)
WHERE trade_date > peak_date AND (recovery_date IS NULL OR trade_date < recovery_date)
GROUP BY symbol, peak_date, peak, recovery_date
HAVING depth >= 0.1

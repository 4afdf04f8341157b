WITH delivered AS (
    SELECT symbol, date AS trade_date, ingestion_timestamp, max(close) AS price,
           max(adj_close) / max(close) AS ratio
    FROM market_data_raw
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND adj_close > 0
    GROUP BY ALL
), steps AS (
    SELECT *, 1 - lag(ratio) OVER run / ratio AS step, lag(price) OVER run AS price_before,
           1 - lag(ratio, 2) OVER run / lag(ratio) OVER run AS step_before,
           1 - ratio / lead(ratio) OVER run AS step_after
    FROM delivered
    WINDOW run AS (PARTITION BY symbol, ingestion_timestamp ORDER BY trade_date)
), implied AS (
    SELECT DISTINCT ON (symbol, trade_date)
           symbol, trade_date, step AS dividend_yield, step * price_before AS implied_dividend
    FROM steps
    WHERE step >= 1e-5
      AND abs(coalesce(step_before, 0)) < 1e-5 AND abs(coalesce(step_after, 0)) < 1e-5
    ORDER BY ingestion_timestamp DESC
), recorded AS (
    SELECT DISTINCT ON (symbol, trade_date)
           symbol, timezone('UTC', date)::DATE AS trade_date, dividends AS recorded_dividend
    FROM market_data_legacy
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND dividends > 0
    ORDER BY ingestion_timestamp DESC NULLS LAST, dividends DESC
), covered AS (
    SELECT DISTINCT symbol, timezone('UTC', date)::DATE AS trade_date, true AS has_bar
    FROM market_data_legacy
)
SELECT * EXCLUDE (has_bar),
       CASE WHEN recorded_dividend IS NULL AND dividend_yield > 0.25 THEN 'IMPLAUSIBLE'
            WHEN has_bar IS NULL THEN 'NOT_COVERED'
            WHEN recorded_dividend IS NULL THEN 'IMPLIED_ONLY'
            WHEN implied_dividend IS NULL THEN 'RECORDED_ONLY'
            WHEN abs(implied_dividend - recorded_dividend) <= 0.1 * recorded_dividend THEN 'AGREED'
            ELSE 'DIFFERENT' END AS status
FROM implied FULL JOIN recorded USING (symbol, trade_date)
LEFT JOIN covered USING (symbol, trade_date)

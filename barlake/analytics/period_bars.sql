WITH best AS (
    SELECT * FROM market_data_raw
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {{preference_order}},
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
), periods AS (
    SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, count(*) AS bars,
           any_value(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
           any_value(close ORDER BY date DESC) AS close, try_cast(sum(volume) AS BIGINT) AS volume
    FROM (SELECT *, unnest(['WEEK', 'MONTH']) AS period FROM best)
    GROUP BY ALL
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol, period ORDER BY period_start), 0) - 1
              AS period_return
FROM periods

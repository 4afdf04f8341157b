SELECT *,
       100 * product(1 + mean_return) OVER (PARTITION BY market ORDER BY trade_date) AS index_level
FROM (
    SELECT market, trade_date, count(*) AS assets, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (daily_return = 0) AS unchanged,
           avg(daily_return) AS mean_return, stddev_samp(daily_return) AS dispersion
    FROM ({{daily_returns}}) JOIN watchlist USING (symbol)
    GROUP BY ALL
)

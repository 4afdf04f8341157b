WITH returns AS (SELECT * FROM ({{daily_returns}}) JOIN watchlist USING (symbol))
SELECT feed_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN least(var_samp(a.daily_return), var_samp(b.daily_return)) >= 1e-18
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM returns AS a JOIN returns AS b USING (feed_id, trade_date)
WHERE a.symbol < b.symbol
GROUP BY feed_id, a.symbol, b.symbol
HAVING count(*) >= 60

WITH returns AS ({{daily_returns}}),
moments AS (
    SELECT asset.symbol, trade_date,
           covar_samp(asset.daily_return, market.daily_return) OVER recent AS covariance,
           corr(asset.daily_return, market.daily_return) OVER recent AS pearson,
           var_samp(asset.daily_return) OVER recent AS variance,
           var_samp(market.daily_return) OVER recent AS market_variance
    FROM returns AS asset JOIN returns AS market USING (trade_date)
    WHERE market.symbol = 'QBENCHX'
    WINDOW recent AS (PARTITION BY asset.symbol ORDER BY trade_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER recent = 60
)
SELECT symbol, trade_date,
       CASE WHEN market_variance >= 1e-18 THEN if(variance < 1e-18, 0, covariance / market_variance)
       END AS beta,
       CASE WHEN least(variance, market_variance) >= 1e-18 THEN pearson END AS correlation
FROM moments

SELECT symbol, date, open, high, low, close, volume, ingestion_timestamp,
       list_filter([
           CASE WHEN coalesce(trim(symbol, ' '), '') = '' THEN 'NO_SYMBOL' END,
           CASE WHEN date IS NULL THEN 'NO_DATE' END,
           CASE WHEN close IS NULL THEN 'NO_CLOSE' END,
           CASE WHEN volume IS NULL THEN 'NO_VOLUME' END,
           CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'BAD_PRICE' END,
           CASE WHEN volume < 0 THEN 'BAD_VOLUME' END,
           CASE WHEN high < low OR open > high OR close > high OR open < low OR close < low
                THEN 'BAD_RANGE' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM market_data_raw
WHERE len(reasons) > 0

SELECT market, trade_date, if(return_1d > 0, 'GAINER', 'LOSER') AS side,
       (row_number() OVER (
           PARTITION BY market, trade_date, side ORDER BY abs(return_1d) DESC, symbol))::INT
               AS place,
       symbol, close, return_1d
FROM ({{feature_history}}) JOIN watchlist USING (symbol)
WHERE return_1d <> 0
QUALIFY place <= 5

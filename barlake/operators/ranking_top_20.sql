SELECT rank_position, symbol, trade_date, return_30d, volatility_7d, trend_signal, score_final
FROM ({{asset_ranking}})
WHERE rank_position <= 20

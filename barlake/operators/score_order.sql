-- Best score first.
score_final DESC, return_30d DESC NULLS LAST, volatility_7d NULLS LAST, symbol NULLS LAST

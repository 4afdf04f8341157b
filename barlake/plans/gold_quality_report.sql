-- The report without its duration, which is measured.
WITH ranking AS ({{asset_ranking}}),
alerts AS ({{market_alerts}}),
ranked AS (
    SELECT count(*) AS ranking_rows, count(DISTINCT symbol) AS ranking_assets,
           count(*) - count(symbol) AS null_ranking_symbol,
           count(*) - count(trade_date) AS null_ranking_trade_date,
           count(*) - count(score_final) AS null_ranking_score,
           count(*) - count(rank_position) AS null_ranking_position,
           count(*) FILTER (copy = 2) AS duplicated_ranks,
           count(*) FILTER (rank_position < 1) AS invalid_rank_positions,
           min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date
    FROM (SELECT *, row_number() OVER (PARTITION BY rank_position) AS copy FROM ranking)
), alerted AS (
    SELECT count(*) AS alert_rows, count(DISTINCT [symbol]) AS assets_with_alert,
           count(*) - count(symbol) AS null_alert_symbol,
           count(*) - count(trade_date) AS null_alert_trade_date,
           count(*) - count(alert_type) AS null_alert_type,
           count(*) - count(severity) AS null_alert_severity,
           count(*) FILTER (alert_type !~ 'HIGH_VOLATILITY|STRONG_(NEGATIVE|POSITIVE)_RETURN')
               AS invalid_alert_types,
           count(*) FILTER (severity !~ 'HIGH|MEDIUM|LOW') AS invalid_severity,
           count(*) FILTER (copy = 2) AS duplicated_alerts
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, alert_type) AS copy
          FROM alerts)
)
SELECT if(list_sum([*COLUMNS('^(null|duplicated|invalid)_')]) > 0, 'WARNING', 'SUCCESS') AS status,
       ranking_rows, ranking_assets, alert_rows, assets_with_alert,
       COLUMNS('^(null|duplicated|invalid)_.*'), min_trade_date, max_trade_date
FROM ranked POSITIONAL JOIN alerted

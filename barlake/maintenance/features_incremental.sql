SELECT features.*,
       CASE merge_action WHEN 'INSERTED' THEN 'NEW' WHEN 'UPDATED' THEN 'REVISED'
                         ELSE 'DEPENDENT' END AS reason
FROM ({{market_features}}) AS features
JOIN ({{bars_upsert}}) AS merged ON features.symbol IS NOT DISTINCT FROM merged.symbol
                                AND features.trade_date IS NOT DISTINCT FROM merged.trade_date
QUALIFY bool_or(merge_action IN ('INSERTED', 'UPDATED')) OVER (
    PARTITION BY features.symbol ORDER BY features.trade_date NULLS LAST ROWS 30 PRECEDING)

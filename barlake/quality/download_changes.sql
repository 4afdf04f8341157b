WITH offered AS (
    WITH deliveries AS (SELECT *, date AS trade_date FROM ({{bronze_ingest}}))
    {{best_of_deliveries}}
), effects AS (
    SELECT symbol, abs(offered.close / nullif(kept.close, 0) - 1) AS revision,
           CASE WHEN kept.trade_date IS NULL THEN 'new'
                WHEN offered.close IS NOT DISTINCT FROM kept.close
                     AND offered.volume IS NOT DISTINCT FROM kept.volume THEN 'confirmed'
                WHEN kept.close IS NOT NULL AND kept.volume IS NOT NULL
                     AND (offered.close IS NULL OR offered.volume IS NULL) THEN 'ignored'
                ELSE 'revised' END AS effect
    FROM offered LEFT JOIN ({{best_of_both_writers}}) AS kept USING (symbol, trade_date)
    WHERE trade_date IS NOT NULL
)
SELECT symbol,
       count(*) FILTER (effect = 'new') AS new_bars,
       count(*) FILTER (effect = 'confirmed') AS confirmed_bars,
       count(*) FILTER (effect = 'revised') AS revised_bars,
       count(*) FILTER (effect = 'ignored') AS ignored_bars,
       max(revision) FILTER (effect = 'revised') AS largest_revision
FROM effects
GROUP BY symbol

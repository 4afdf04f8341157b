SELECT report_path, feed_id, layer, started_at, row_count,
       quantile_disc(row_count, 0.5) OVER past AS baseline,
       if(row_count < baseline, 'LOW', 'HIGH') AS direction
FROM ({{report_history}})
WHERE row_count IS NOT NULL
WINDOW past AS (PARTITION BY feed_id, layer ORDER BY started_at, report_path
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 7 AND 4 * abs(row_count::HUGEINT - baseline) > baseline

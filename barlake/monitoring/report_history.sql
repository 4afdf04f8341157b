WITH fields AS (
    SELECT *, report -> '$.pipeline_status' AS finish, report -> '$.status' AS verdict,
           report -> '$.current_step' AS step,
           CASE layer WHEN 'bronze' THEN report -> '$.metrics.rows_ingested'
                      WHEN 'silver' THEN report -> '$.metrics.rows_processed'
                      WHEN 'gold' THEN report -> '$.metrics.ranking_rows' END AS handled,
           report -> '$.metrics.ingestion_duration_seconds' AS seconds,
           report -> '$.metrics.missing_assets' AS assets,
           report -> '$.missing_columns' AS absent,
           report -> '$.date_range.max_trade_date' AS newest
    FROM ({{parsed_reports}})
)
SELECT report_path, feed_id, layer, started_at,
       CASE WHEN json_type(finish) = 'VARCHAR' THEN finish ->> '$' END AS run_status,
       CASE WHEN report IS NULL THEN 'UNREADABLE'
            WHEN json_type(verdict) = 'VARCHAR' THEN verdict ->> '$' END AS status,
       CASE WHEN json_type(step) = 'VARCHAR' THEN step ->> '$' END AS current_step,
       CASE WHEN json_type(handled) LIKE '%BIGINT' THEN try_cast(handled AS BIGINT) END
           AS row_count,
       CASE WHEN json_type(seconds) ~ 'U?BIGINT|DOUBLE' THEN try_cast(seconds AS DOUBLE) END
           AS duration_seconds,
       CASE WHEN json_structure(assets) = '["VARCHAR"]' OR assets = '[]' THEN assets ->> '$[*]' END
           AS missing_assets,
       CASE WHEN json_structure(absent) = '["VARCHAR"]' OR absent = '[]' THEN absent ->> '$[*]'
            WHEN json_type(absent) = 'OBJECT' THEN list_sort(flatten(list_transform(
                map_entries(try_cast(absent AS MAP(VARCHAR, VARCHAR[]))),
                lambda dataset: list_transform(dataset.value, lambda c: dataset.key || '.' || c))))
       END AS missing_columns,
       CASE WHEN newest::VARCHAR ~ '"\d{4}-\d{2}-\d{2}"' THEN try_cast(newest ->> '$' AS DATE) END
           AS max_trade_date
FROM fields

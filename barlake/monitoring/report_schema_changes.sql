WITH typed AS (
    SELECT *, (report -> '$.schema.dtypes')::MAP(VARCHAR, VARCHAR) AS later
    FROM ({{parsed_reports}})
    WHERE layer = 'bronze' AND json_type(report, '$.schema.dtypes') = 'OBJECT'
), pairs AS (
    SELECT *, lag(later) OVER (PARTITION BY feed_id ORDER BY started_at, report_path) AS earlier
    FROM typed
    QUALIFY earlier IS NOT NULL
)
SELECT report_path, feed_id, started_at, column_name,
       CASE WHEN NOT map_contains(earlier, column_name) THEN 'ADDED'
            WHEN NOT map_contains(later, column_name) THEN 'DROPPED'
            WHEN earlier[column_name] IS DISTINCT FROM later[column_name] THEN 'RETYPED'
       END AS change_type,
       earlier[column_name] AS old_type, later[column_name] AS new_type
FROM (
    SELECT *, unnest(list_distinct(map_keys(earlier) || map_keys(later))) AS column_name FROM pairs
)
WHERE change_type IS NOT NULL

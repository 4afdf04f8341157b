WITH runs AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(started_at)))::DATE AS week_start,
           CASE WHEN status = 'FAILED' THEN current_step END AS failed_step,
           count(failed_step) OVER (PARTITION BY layer, week_start, failed_step) AS step_failures
    FROM ({{report_history}})
), weeks AS (
    SELECT layer, week_start, count(*) AS runs,
           count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'WARNING') AS warned,
           count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status = 'UNREADABLE') AS unreadable,
           first(failed_step ORDER BY step_failures DESC, failed_step) AS top_failed_step,
           list(duration_seconds ORDER BY duration_seconds NULLS LAST) AS seconds,
           count(duration_seconds) AS n
    FROM runs
    GROUP BY ALL
)
SELECT * EXCLUDE (seconds, n), seconds[(n + 1) // 2] AS median_seconds,
       seconds[(95 * n + 99) // 100] AS p95_seconds
FROM weeks

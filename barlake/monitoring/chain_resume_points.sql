WITH attempts AS (
    SELECT *, (make_timestamp(epoch_us(started_at)) - INTERVAL 23 HOUR)::DATE AS night,
           {'at': started_at, 'ok': run_status IS NOT DISTINCT FROM 'SUCCESS'} AS attempt
    FROM ({{report_history}})
), reported AS (
    SELECT feed_id, night, count(*) AS reports,
           last(attempt ORDER BY started_at, report_path) FILTER (layer = 'bronze') AS bronze,
           last(attempt ORDER BY started_at, report_path) FILTER (layer = 'silver') AS silver,
           last(attempt ORDER BY started_at, report_path) FILTER (layer = 'gold') AS gold
    FROM attempts
    GROUP BY ALL
), nights AS (
    SELECT feed_id, unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night
    FROM reported
    GROUP BY feed_id
)
SELECT feed_id, night, coalesce(reports, 0) AS reports,
       CASE WHEN bronze.ok IS NOT TRUE THEN 'bronze'
            WHEN (silver.ok AND silver.at >= bronze.at) IS NOT TRUE THEN 'silver'
            WHEN (gold.ok AND gold.at >= silver.at) IS NOT TRUE THEN 'gold' END AS resume_from,
       gold.ok IS TRUE AND resume_from IS NOT NULL AS stale_gold
FROM nights LEFT JOIN reported USING (feed_id, night)

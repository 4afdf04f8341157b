WITH described AS (
    SELECT 'market_data_raw' AS table_name, column_name, column_type, row_number() OVER () AS place
    FROM (DESCRIBE market_data_raw)
    UNION ALL SELECT 'market_data_legacy', column_name, column_type, row_number() OVER ()
    FROM (DESCRIBE market_data_legacy)
    UNION ALL SELECT 'snapshot_archive', column_name, column_type, row_number() OVER ()
    FROM (DESCRIBE snapshot_archive)
), counted AS (
    SELECT 'market_data_raw' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                 FROM market_data_raw) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL SELECT 'market_data_legacy', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                 FROM market_data_legacy) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL SELECT 'snapshot_archive', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                 FROM snapshot_archive) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
SELECT table_name, column_name, place::INT AS column_position,
       replace(split_part(lower(column_type), ' ', 1), 'varchar', 'string') AS data_type,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count,
       count(DISTINCT column_type) OVER (PARTITION BY column_name) > 1 AS type_conflict
FROM described JOIN counted USING (table_name, column_name)

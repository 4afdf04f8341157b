SELECT symbol, sum(copies)::BIGINT AS row_count, count(*) AS bars,
       count(*) FILTER (copies > 1) AS duplicate_groups, sum(copies - 1)::BIGINT AS extra_rows,
       count(*) FILTER (variants > 1) AS conflicting_groups, max(copies) AS max_copies
FROM (
    SELECT symbol, date, count(*) AS copies, count(DISTINCT (close, volume)) AS variants
    FROM market_data_raw
    GROUP BY ALL
)
GROUP BY symbol

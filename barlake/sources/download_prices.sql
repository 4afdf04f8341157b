-- One typed row per data line of each usable download.
WITH cells AS (
    SELECT download_id, symbol, fetched_at, column_names AS names,
           list_transform(string_split(unnest(data), ','), lambda c: trim(c, ' ')) AS cell
    FROM ({{download_lines}})
    WHERE outcome = 'LOADED'
), typed AS (
    SELECT *,
           list_transform(cell, lambda c:
               CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(c AS DOUBLE)) THEN try_cast(c AS DOUBLE) END) AS number,
           left(cell[list_position(names, 'date')], 10) AS day_text,
           try_cast(cell[list_position(names, 'volume')] AS DECIMAL(38, 18)) AS shares
    FROM cells
)
SELECT download_id, fetched_at, symbol,
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') AND day_text >= '0001'
            THEN try_cast(day_text AS DATE) END AS date,
       number[list_position(names, 'adj_close')] AS adj_close,
       number[list_position(names, 'close')] AS close,
       number[list_position(names, 'high')] AS high,
       number[list_position(names, 'low')] AS low,
       number[list_position(names, 'open')] AS open,
       CASE WHEN number[list_position(names, 'volume')] IS NOT NULL AND shares = floor(shares)
            THEN try_cast(shares AS BIGINT) END AS volume
FROM typed

-- Each download with its normalised header, its data lines and its outcome.
WITH split AS (
    SELECT *,
           list_filter(string_split_regex(coalesce(body, ''), '\r?\n'), lambda l: l <> '') AS lines
    FROM price_downloads
), parts AS (
    SELECT download_id, symbol, fetched_at, error_message,
           coalesce(list_transform(string_split(lines[1], ','), lambda cell:
               replace(lower(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
           ), []) AS column_names,
           lines[greatest(header_lines, 1)::BIGINT + 1:] AS data
    FROM split
)
SELECT *,
       CASE WHEN error_message IS NOT NULL THEN 'FAILED'
            WHEN len(data) = 0 THEN 'EMPTY'
            WHEN list_filter(data, lambda l: len(string_split(l, ',')) <> len(column_names)) <> []
                THEN 'MALFORMED'
            ELSE 'LOADED' END AS outcome
FROM parts

-- The documents that hold at least 0.8 of a benchmark item's five-word shingles.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT doc_id, item_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3], words[n + 4])
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
), wanted AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM shingles
    WHERE item_id IS NOT NULL
)
SELECT doc_id, wanted.item_id, item_shingles, count(*) AS shared_shingles,
       shared_shingles / item_shingles AS containment
FROM shingles JOIN wanted USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, wanted.item_id, item_shingles
HAVING containment >= 0.8

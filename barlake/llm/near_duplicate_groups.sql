-- The components of documents whose sets of word pairs have a Jaccard similarity of 0.8 or more.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda n: concat_ws(' ', words[n], words[n + 1])
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reachable
GROUP BY doc_id

WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer
    FROM ({{peer_correlations}})
    WHERE correlation >= 0.6
), reach AS (
    SELECT symbol, symbol AS member FROM watchlist
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS links
FROM reach
GROUP BY symbol

-- The symbols that each symbol reaches over links.
-- uses: correlations
WITH RECURSIVE links AS (
    SELECT symbol, peer FROM correlations WHERE peer <> symbol AND correlation >= 0.6
), reached AS (
    SELECT symbol, peer FROM correlations WHERE peer = symbol
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.peer
)
SELECT symbol, min(peer) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol

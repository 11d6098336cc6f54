-- Each symbol's three most correlated other symbols.
-- uses: correlations
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer)::INT AS position,
    peer, correlation
FROM correlations WHERE peer <> symbol
QUALIFY position <= 3

-- Holes between each pair's trade ids.
-- uses: trades
SELECT pair, symbol,
    lag(trade_id) OVER (PARTITION BY pair ORDER BY trade_id) + 1 AS first_missing,
    trade_id - 1 AS last_missing,
    trade_id - first_missing AS missing_trades
FROM (SELECT DISTINCT pair, symbol, trade_id FROM trades WHERE trade_id IS NOT NULL)
QUALIFY missing_trades > 0

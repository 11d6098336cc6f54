-- The first delivery of every trade.
-- uses: trades
SELECT * FROM trades
QUALIFY trade_id IS NULL OR seq = min(seq) OVER (PARTITION BY pair, trade_id)

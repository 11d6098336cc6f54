-- The minutes in which two pairs of a coin are over half a percent apart.
-- reads trade_messages as: FROM trade_log
-- uses: first_trades
WITH minutes AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS window_start, pair, count(*) AS trades,
        sum(quantity) AS volume, sum(price_usd * quantity) / volume AS vwap
    FROM first_trades WHERE price_usd > 0 AND quantity > 0 GROUP BY symbol, window_start, pair
)
SELECT symbol, window_start, a.pair AS pair_a, b.pair AS pair_b,
    a.trades AS trades_a, b.trades AS trades_b, a.volume AS volume_a, b.volume AS volume_b,
    a.vwap AS vwap_a, b.vwap AS vwap_b, 200 * (vwap_b - vwap_a) / (vwap_a + vwap_b) AS divergence_pct
FROM minutes a JOIN minutes b USING (symbol, window_start)
WHERE pair_a < pair_b AND abs(divergence_pct) > 0.5

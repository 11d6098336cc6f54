-- Every staged bar with the latest snapshot that has its very symbol.
-- uses: stage_bars, stage_markets
WITH newest AS (
    SELECT DISTINCT ON (symbol) * FROM stage_markets
    ORDER BY symbol, snapshot_date DESC, ingested_at DESC, name DESC, price_usd DESC,
        market_cap DESC, volume_24h DESC, price_change DESC, rank DESC, fdv DESC
)
SELECT stage_bars.*, name, market_cap, volume_24h, price_change AS daily_price_change_pct,
    rank AS market_cap_rank, fdv, market_cap_category
FROM stage_bars LEFT JOIN newest USING (symbol)

-- Every staged bar with the latest snapshot of its ticker.
-- uses: stage_bars, tickers, latest_snapshots
SELECT stage_bars.*, name, market_cap, volume_24h, price_change AS daily_price_change_pct,
    rank AS market_cap_rank, fdv, market_cap_category
FROM stage_bars JOIN tickers USING (symbol) LEFT JOIN latest_snapshots USING (ticker)

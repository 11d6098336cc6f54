-- Cap and volume per day and tier, and per day.
-- uses: snapshots
WITH sized AS (
    SELECT snapshot_date, market_cap_category AS tier, ticker,
        coalesce(market_cap, 0) AS cap, coalesce(volume_24h, 0) AS volume,
        sum(cap) OVER (PARTITION BY snapshot_date) AS day_cap
    FROM snapshots WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, coalesce(tier, 'all') AS market_cap_category, count(*) AS coin_count,
    sum(cap) AS total_cap, sum(volume) AS total_volume,
    100 * total_cap / nullif(max(day_cap), 0) AS cap_share_pct,
    first(ticker ORDER BY cap DESC, ticker) AS top_ticker,
    100 * max(cap) / nullif(total_cap, 0) AS top_share_pct
FROM sized GROUP BY snapshot_date, ROLLUP (tier)

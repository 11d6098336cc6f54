-- The cleaned market snapshots with their tiers.
WITH cleaned AS (
    SELECT upper(symbol) AS symbol, name, price_usd,
        CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
        CASE WHEN isfinite(volume_24h) THEN volume_24h END AS volume_24h,
        CASE WHEN isfinite(price_change) THEN price_change END AS price_change,
        rank,
        CASE WHEN isfinite(fdv) THEN fdv END AS fdv,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(snapshot_date AS DATE) END AS snapshot_date,
        ingested_at
    FROM market_snapshots
    WHERE isfinite(price_usd) AND price_usd > 0
)
SELECT *,
    CASE WHEN market_cap >= 1e10 THEN 'large_cap' WHEN market_cap >= 1e9 THEN 'mid_cap'
        WHEN market_cap >= 1e8 THEN 'small_cap' ELSE 'micro_cap' END AS market_cap_category
FROM cleaned

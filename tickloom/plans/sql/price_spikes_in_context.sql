-- 30-second windows that span more than one percent, with the latest snapshot.
-- uses: ticks, latest_snapshots
WITH spikes AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, event_timestamp) AS window_start,
        count(*) AS ticks, min(price_usd) AS min_price, max(price_usd) AS max_price
    FROM ticks WHERE price_usd > 0 GROUP BY ALL HAVING max_price > 1.01 * min_price
)
SELECT spikes.*, 100 * (max_price - min_price) / min_price AS range_pct,
    rank AS market_cap_rank, market_cap, price_change AS daily_price_change_pct
FROM spikes
LEFT JOIN coins ON coin_id = lower(symbol)
LEFT JOIN latest_snapshots ON latest_snapshots.ticker = upper(coalesce(coins.ticker, symbol))

-- Closed minute bars with the latest snapshot of their ticker.
-- uses: ticks, latest_snapshots
WITH minutes AS (
    SELECT upper(symbol) AS symbol,
        date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS bar_end,
        arg_max(price_usd, seq) AS closing, count(*) AS record_count
    FROM ticks GROUP BY ALL
)
SELECT symbol, bar_end AS event_timestamp, closing AS price_usd, record_count, name, market_cap,
    rank AS market_cap_rank, price_change AS daily_price_change_pct, market_cap_category
FROM minutes
LEFT JOIN coins ON coin_id = lower(symbol)
LEFT JOIN latest_snapshots ON latest_snapshots.ticker = upper(coalesce(coins.ticker, symbol))
WHERE closing > 0 AND bar_end + INTERVAL 10 SECOND <= (SELECT max(event_timestamp) FROM ticks)

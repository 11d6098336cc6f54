-- The chained, cap-weighted mean of all tickers' minute moves.
-- uses: stage_bars, tickers, snapshots
WITH prices AS (
    SELECT DISTINCT ON (ticker, event_timestamp) ticker, event_timestamp, event_date, price_usd
    FROM stage_bars JOIN tickers USING (symbol)
    ORDER BY ticker, event_timestamp, record_count DESC, price_usd DESC
), moves AS (
    SELECT later.*, later.price_usd / earlier.price_usd AS ratio
    FROM prices AS later
    JOIN prices AS earlier ON earlier.ticker = later.ticker
        AND earlier.event_timestamp = later.event_timestamp - INTERVAL 1 MINUTE
), weighted AS (
    SELECT DISTINCT ON (ticker, event_timestamp) event_timestamp, ratio, market_cap
    FROM moves JOIN snapshots USING (ticker) WHERE snapshot_date < event_date
    ORDER BY ticker, event_timestamp, snapshot_date DESC
), minutes AS (
    SELECT event_timestamp, count(*) AS members, sum(market_cap) AS total_cap,
        sum(market_cap * ratio) / total_cap AS growth
    FROM weighted WHERE market_cap > 0 GROUP BY event_timestamp
)
SELECT *, 1000 * product(growth) OVER (ORDER BY event_timestamp) AS index_level FROM minutes

-- The closed five-minute windows that start at every minute.
-- uses: ticks
WITH placed AS (
    SELECT *, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM ticks WHERE price_usd > 0
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS ticks,
    avg(price_usd) AS avg_price, stddev_pop(price_usd) AS price_stddev,
    100 * (max(price_usd) - min(price_usd)) / avg_price AS range_pct
FROM placed GROUP BY symbol, window_start
HAVING window_end + INTERVAL 10 SECOND <= (SELECT max(event_timestamp) FROM placed)

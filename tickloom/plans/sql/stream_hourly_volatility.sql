-- Closed hours of the minute bars with a positive close.
-- uses: ticks
WITH minutes AS (
    SELECT upper(symbol) AS symbol,
        date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS bar_end,
        avg(price_usd) AS mean, stddev_pop(price_usd) AS deviation,
        min(price_usd) AS low, max(price_usd) AS high
    FROM ticks GROUP BY ALL HAVING arg_max(price_usd, seq) > 0
)
SELECT symbol, date_trunc('hour', bar_end) AS window_hour, count(*) AS window_count,
    avg(deviation) AS avg_price_stddev, avg(mean) AS hourly_avg_price,
    min(low) AS hourly_low, max(high) AS hourly_high,
    100 * (hourly_high - hourly_low) / nullif(hourly_avg_price, 0) AS hourly_range_pct
FROM minutes GROUP BY symbol, window_hour
HAVING window_hour + INTERVAL 3610 SECOND <= (SELECT max(event_timestamp) FROM ticks)

-- One bar per symbol and minute of all ticks.
-- uses: ticks
WITH placed AS (
    SELECT seq, symbol, event_timestamp, price_usd AS price,
        date_trunc('minute', event_timestamp) AS window_start
    FROM ticks
)
SELECT symbol, last(price ORDER BY seq) AS price_usd,
    round(avg(price), 6) AS avg_price,
    round(min(price), 6) AS min_price,
    round(max(price), 6) AS max_price,
    round(stddev_pop(price), 6) AS price_stddev,
    round(first(price ORDER BY seq), 6) AS open_price,
    round(price_usd, 6) AS close_price,
    count(*) AS record_count,
    window_start, window_start + INTERVAL 1 MINUTE AS window_end, window_end AS event_timestamp
FROM placed GROUP BY symbol, window_start

-- Five-minute bars that open and close by event time.
-- uses: ticks
WITH placed AS (
    SELECT seq, symbol, event_timestamp, price_usd AS price,
        time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start
    FROM ticks
)
SELECT symbol, last(price ORDER BY event_timestamp, price) AS price_usd,
    round(avg(price), 6) AS avg_price,
    round(min(price), 6) AS min_price,
    round(max(price), 6) AS max_price,
    round(stddev_pop(price), 6) AS price_stddev,
    round(first(price ORDER BY event_timestamp, price), 6) AS open_price,
    round(price_usd, 6) AS close_price,
    count(*) AS record_count,
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, window_end AS event_timestamp
FROM placed GROUP BY symbol, window_start
